"""Wide, spreadsheet-shaped tables conformed to feed rows, and feed replacement by period."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payfold.operators.analytics import filtered_kpi_report, kpi_report
from payfold.sources.conform import conform_feed, resolve_id_column, trim_headers
from tests.rows import feed


def test_trim_headers_and_id_aliases(spark):
    df = spark.createDataFrame([("PS-004", " 7 "), ("12.0", None)], "`P. S. No` string, ` Name ` string")
    t = trim_headers(df)
    assert t.columns == ["P. S. No", "Name"]
    assert [r.employee_id for r in resolve_id_column(t).collect()] == [None, 12]
    assert [r.employee_id for r in resolve_id_column(t, digits_only=True).collect()] == [4, 12]
    none = resolve_id_column(spark.createDataFrame([("x",)], "Name string"))
    assert none.first().employee_id is None


def test_conform_host_sheet(spark):
    cols = ["PS Number", " Name", "Current Category", "Company Code", "Base BU", "Business Unit",
            "Country", "Assignment CTC ", "Currency", "VC"]
    df = spark.createDataFrame([("10151783", "A", "x", "C100", "Unit", "U", "JP", "118755",
                                 "JPY", " 8824 ")], ", ".join(f"`{c}` string" for c in cols))
    row = conform_feed(df, "host_feed").first()
    assert (row.employee_id, row.ctc, row.vc, row.country) == (10151783, 118755, 8824, "JP")


def test_conform_names_missing_required_columns(spark):
    df = spark.createDataFrame([("1", "x")], "`PS Number` string, Name string")
    with pytest.raises(ValueError, match="Assignment CTC"):
        conform_feed(df, "host_feed")


def test_conform_retainer_sheet_keeps_typed_id(spark):
    df = spark.createDataFrame([("PS-10234567", "USD", "Monthly", "1,200")],
                               "`PS_Number` string, Currency string, "
                               "`Frequency Service Fee` string, `Service Fee` string")
    row = conform_feed(df, "retainer_feed").first()
    assert (row.raw_id, row.currency, row.fee, row.fixed_pay) == (
        "PS-10234567", "USD", "1,200", None)


def test_filtered_kpis(spark):
    rows = spark.createDataFrame(
        [("2025-01", "Active", "IN", 1.0, 10.0), ("2025-01", "HostCountry", "GB", 2.0, 20.0),
         ("2025-01", "Active", None, None, 30.0), ("2025-01", "Active", "IN", 5.5, 40.0)],
        "period string, source string, country string, experience double, ctc_usd double")
    rows = rows.withColumn("fixed_pay", F.lit(1)).withColumn("total_pay", F.lit(2))
    # Default range 0..5 (5.5 truncated) drops the 5.5 row; null experience counts as 0.
    k = filtered_kpi_report(rows).first()
    assert (k.rows, k.sum_usd, k.median_usd) == (3, 60.0, 20.0)
    k = filtered_kpi_report(rows, {"country": ["IN"], "source": []}).first()
    assert (k.rows, k.sum_usd) == (1, 10.0)
    assert filtered_kpi_report(rows, {"country": ["FR"]}).count() == 0
    assert kpi_report(rows).first().rows == 4


def test_pivot_and_rollup_operators(spark):
    from payfold.operators.analytics import group_rollup, pivot_table
    df = spark.createDataFrame(
        [("2025-01", "IN", "Active", 1), ("2025-01", "IN", "HostCountry", 2),
         ("2025-01", None, "Active", 3), ("2025-01", "IN", "Active", 4)],
        "period string, country string, source string, ctc int")
    p = pivot_table(df, ["period", "country"], "source", ["Active", "HostCountry", "Retainers"],
                    F.sum("ctc"), {"HostCountry": "host"}, fill=0)
    got = sorted((r.country or "", r.Active, r.host, r.Retainers) for r in p.collect())
    assert got == [("", 3, 0, 0), ("IN", 5, 2, 0)]
    r = group_rollup(df, ["country", "source"], [F.count(F.lit(1)).alias("rows")])
    levels = sorted((x.level, x.country or "", x.source or "", x.rows) for x in r.collect())
    assert levels == [(0, "", "", 4), (1, "", "", 1), (1, "IN", "", 3), (2, "", "Active", 1),
                      (2, "IN", "Active", 2), (2, "IN", "HostCountry", 1)]
