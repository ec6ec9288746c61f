"""Declared schemas of the input tables and the column order of the pay summary.

Feeds are read with these schemas rather than inferred ones, so a feed whose file drifts
from its declared layout fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# First and last month of the month-by-month reports.
REPORT_MONTHS = ("2025-01", "2025-12")

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(19, 10)
USD = T.DecimalType(38, 14)

_UPLOAD = [
    T.StructField("row_seq", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(_UPLOAD + [T.StructField(n, t) for n, t in fields])


S, L, D = T.StringType(), T.LongType(), T.DoubleType()

FEED_SCHEMAS: dict[str, T.StructType] = {
    "salary_feed": _struct(
        ("employee_id", L), ("name", S), ("gender", S), ("grade", S), ("company_code", S),
        ("job_family", S), ("country", S), ("bu_code", S), ("bu_name", S), ("currency", S),
        ("ctc", MONEY), ("base_pay", MONEY), ("pf", MONEY), ("gratuity", MONEY),
        ("superannuation", MONEY), ("variable_pay", MONEY), ("retention_bonus", MONEY),
        ("other_benefits", MONEY),
    ),
    "roster": _struct(
        ("employee_id", L), ("work_site", S), ("experience", D), ("gender", S),
        ("job_family", S), ("company_code", S), ("country", S), ("grade", S),
        ("bu_name", S), ("bu_code", S),
    ),
    "host_feed": _struct(
        ("employee_id", L), ("name", S), ("current_category", S), ("business_unit", S),
        ("company_code", S), ("bu_name", S), ("country", S), ("currency", S),
        ("ctc", MONEY), ("vc", MONEY),
    ),
    "overseas_feed": _struct(
        ("employee_id", L), ("name", S), ("current_category", S), ("company_code", S),
        ("bu_name", S), ("bu_code", S), ("country", S), ("currency", S), ("ctc", MONEY),
        ("fixed_pay", MONEY), ("variable_comp", MONEY), ("retention_bonus", MONEY),
        ("social_security", MONEY),
    ),
    "retainer_feed": _struct(
        ("raw_id", S), ("name", S), ("currency", S), ("fee_frequency", S), ("fee", S),
        ("fixed_pay", MONEY), ("total_pay", MONEY), ("retirals", MONEY),
        ("retention_bonus", MONEY), ("other_benefits", MONEY),
    ),
    "promotions": _struct(
        ("employee_id", L), ("allocated_bu", S), ("promotion_grade", S),
        ("promotion_serial", D),
    ),
    "increments": _struct(
        ("employee_id", L), ("year", T.IntegerType()), ("increment_strata", S),
    ),
}

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "grade_levels": T.StructType([T.StructField("grade", S), T.StructField("level", S)]),
    "fx_lines": T.StructType([T.StructField("line_no", L), T.StructField("line", S)]),
    "sheet_rows": T.StructType([
        T.StructField("file_name", S),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("cells", T.ArrayType(S)),
    ]),
}

# The four pay feeds.
PAY_FEEDS = ("salary_feed", "host_feed", "overseas_feed", "retainer_feed")
# Feeds a summary cannot be built without, and every uploaded feed.
REQUIRED_FEEDS = ("salary_feed", "roster", "host_feed", "overseas_feed")
ALL_FEEDS = ("salary_feed", "roster", "host_feed", "overseas_feed", "retainer_feed",
             "promotions", "increments")

# The nine descriptive attributes the roster fills in.
ROSTER_ATTRIBUTES = ("work_site", "gender", "job_family", "company_code", "country", "grade",
                     "bu_name", "bu_code", "experience")

# Summary columns in output order, after the partition column ``period``.
SUMMARY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source", S), ("employee_id", L), ("work_site", S), ("currency", S), ("fx_rate", RATE),
    ("ctc_usd", USD), ("bu_label", S), ("grade", S), ("promotion_grade", S),
    ("promotion_date", T.DateType()), ("increment_strata", S), ("level", S), ("gender", S),
    ("company_code", S), ("job_family", S), ("country", S), ("experience", D),
    ("variable_pay", MONEY), ("retention_bonus", MONEY), ("retirals", MONEY),
    ("other_benefits", MONEY), ("ctc", MONEY), ("fixed_pay", MONEY), ("total_pay", MONEY),
]

# Of a summary that lists equal rows once: how many of them a row stands for, up to the limit.
COPIES = "copies"
MOST_COPIES = 9999

# Filter facets of the summary, in the order the filter panel lists them.
SUMMARY_FACETS = ("source", "gender", "company_code", "job_family", "country", "currency",
                  "bu_label", "work_site", "promotion_grade", "increment_strata", "level")
