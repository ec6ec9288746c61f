"""Conforming wide, spreadsheet-shaped feed tables to the library's column names.

Exported workbooks (CSV or Parquet written from the original sheets) keep the sheet's
header texts as column names. These helpers strip the names, find the employee-number
column under any of its spellings, and select and rename each feed's columns, failing on a
missing required column with its name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.functions import normalize_id, parse_strict_id, strip_ws
from payfold.schemas import FEED_SCHEMAS
from payfold.sources.workbooks import ID_ALIASES

# Sheet header -> library column, per feed. Columns marked optional may be absent.
FEED_COLUMNS: dict[str, dict[str, str]] = {
    "salary_feed": {
        "Name": "name", "Gender": "gender", "Current Grade": "grade",
        "Company Code": "company_code", "Job Family": "job_family", "Country": "country",
        "Base BU Code": "bu_code", "Base BU": "bu_name", "CTC(Interface)": "ctc",
        "Currency(Interface)": "currency", "Base": "base_pay", "PF": "pf",
        "Gratuity": "gratuity", "Superannuation": "superannuation",
        "Variable Pay": "variable_pay", "Retention Bonus": "retention_bonus",
        "Mediclaim Premium": "other_benefits",
    },
    "roster": {
        "Onsite/Offshore": "work_site", "Experience Total": "experience", "Gender": "gender",
        "Job Family": "job_family", "Company Code": "company_code", "Country": "country",
        "Current Grade": "grade", "Base BU": "bu_name", "Base BU Code": "bu_code",
    },
    "host_feed": {
        "Name": "name", "Current Category": "current_category", "Company Code": "company_code",
        "Base BU": "bu_name", "Business Unit": "business_unit", "Country": "country",
        "Assignment CTC": "ctc", "Currency": "currency", "VC": "vc",
    },
    "overseas_feed": {
        "Name": "name", "Current Category": "current_category", "Company Code": "company_code",
        "Base BU": "bu_name", "Base BU Code": "bu_code", "Country": "country",
        "CTC(Interface)": "ctc", "Currency(Interface)": "currency", "Fixed": "fixed_pay",
        "Variable Compensation": "variable_comp", "Retention Bonus": "retention_bonus",
        "Social Security": "social_security",
    },
    "retainer_feed": {
        "Name": "name", "Currency": "currency", "Frequency Service Fee": "fee_frequency",
        "Service Fee": "fee", "Fixed": "fixed_pay", "Total": "total_pay",
        "Retirals": "retirals", "Retention Bonus": "retention_bonus",
        "Other benefits": "other_benefits",
    },
    "promotions": {"Allocated BU": "allocated_bu", "Promotion Grade": "promotion_grade",
                   "YLP": "promotion_serial"},
    "increments": {"Year": "year", "Increment Strata": "increment_strata"},
}
# Columns a feed may lack: names never used downstream, and every retainer column.
OPTIONAL_COLUMNS = {
    "salary_feed": {"name"}, "host_feed": {"name", "current_category", "business_unit"},
    "overseas_feed": {"name", "current_category"},
    "retainer_feed": set(FEED_COLUMNS["retainer_feed"].values()),
    "promotions": {"allocated_bu"},
}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def resolve_id_column(df: DataFrame, aliases: Sequence[str] = ID_ALIASES,
                      name: str = "employee_id", digits_only: bool = False) -> DataFrame:
    """Add ``name`` read from the first present ID column, or null when there is none.

    Numbers are read strictly (``PS-004`` is null) unless ``digits_only``, which keeps the
    digits of text IDs as the retainer feed does.
    """
    found = next((a for a in aliases if a in df.columns), None)
    if found is None:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    raw = F.col(f"`{found}`").cast("string")
    return df.withColumn(name, normalize_id(raw) if digits_only else parse_strict_id(raw))


def conform_feed(df: DataFrame, feed: str, columns: Mapping[str, str] | None = None,
                 optional: set[str] | None = None, types: Mapping[str, str] | None = None
                 ) -> DataFrame:
    """Select and rename a feed's columns to the library's names and types.

    Header names are stripped first. A missing required column raises an error naming it;
    missing optional columns are null. Values that do not parse as the target type are
    null. ``employee_id`` is resolved from the ID aliases (digits kept for retainers).
    """
    cols = columns or FEED_COLUMNS[feed]
    opt = OPTIONAL_COLUMNS.get(feed, set()) if optional is None else optional
    df = trim_headers(df)
    missing = sorted(src for src, dst in cols.items() if src not in df.columns and dst not in opt)
    if missing:
        raise ValueError(f"{feed}: missing required columns {missing}")
    if feed == "retainer_feed":
        # Retainer IDs stay as typed; their digits are read when the population is built.
        found = next((a for a in ID_ALIASES if a in df.columns), None)
        raw = F.col(f"`{found}`").cast("string") if found else F.lit(None).cast("string")
        df = df.withColumn("raw_id", raw)
    else:
        df = resolve_id_column(df)
    schema = {f.name: f.dataType.simpleString() for f in FEED_SCHEMAS[feed].fields}
    schema.update(types or {})
    out = []
    for src, dst in cols.items():
        typ = schema.get(dst, "string")
        c = F.col(f"`{src}`") if src in df.columns else F.lit(None)
        if typ != "string" and src in df.columns:
            c = strip_ws(c.cast("string")).try_cast(typ)
        out.append(c.cast(typ).alias(dst))
    keep = [c for c in ("row_seq", "period", "uploaded_at", "employee_id", "raw_id")
            if c in df.columns]
    return df.select(*keep, *out)
