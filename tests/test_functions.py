"""Edge cases of the column functions and dedup rules on hand-built values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payfold.functions import (annualize_fee, bu_label, format_amount, host_pay, normalize_id,
                               parse_decimal_text, parse_strict_id, period_key, salaried_pay,
                               serial_to_date)
from payfold.operators.enrich import attach_level, convert_currency, fill_promotion_grade, latest_increment
from payfold.operators.populations import pay_rows, resolve_precedence
from tests.rows import feed, lookup


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalized_ids(spark):
    got = one_column(spark, ["PS-004", "12 34", "abc", "123.0", "12.5", " 10234567 ",
                             "ps10234567/a", "99999999999999999999", None, "-5"], normalize_id)
    assert got == [4, 1234, None, 123, None, 10234567, 10234567, None, None, 5]


def test_strict_ids(spark):
    got = one_column(spark, ["00123", "123.0", "PS-004", "12.5", "", "TBD", None,
                             "010234567"], parse_strict_id)
    assert got == [123, 123, None, None, None, None, None, 10234567]


def test_decimal_text(spark):
    got = one_column(spark, ["1e3", "1,200", "12d", "NaN", "1.234e+05", " 963 ", "1200 INR",
                             "", "-2.5"], parse_decimal_text)
    assert [None if v is None else float(v) for v in got] == [
        1000.0, None, None, None, 123400.0, 963.0, None, None, -2.5]


def test_salaried_pay_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None)],
                               "b decimal(18,4), p decimal(18,4), g decimal(18,4), "
                               "s decimal(18,4), v decimal(18,4), r decimal(18,4)")
    pay = salaried_pay("b", "p", "g", "s", "v", "r")
    row = df.select(*[c.alias(k) for k, c in pay.items()]).first()
    assert all(float(v) == 0.0 for v in row)


def test_host_pay(spark):
    df = spark.createDataFrame([(Decimal(100), Decimal(10)), (Decimal(100), None)],
                               "c decimal(18,4), v decimal(18,4)")
    pay = host_pay("c", "v")
    got = [(r[0], r[1]) for r in df.select(pay["fixed_pay"], pay["total_pay"]).collect()]
    assert [(None if a is None else float(a), None if b is None else float(b))
            for a, b in got] == [(90.0, 110.0), (None, None)]


def test_annualize_fee(spark):
    freqs = ["ANNUAL", " monthly ", "Weekly", "daily\t", "HOURLY", "QUARTERLY", None, "Per Month"]
    df = spark.createDataFrame([("10", f) for f in freqs], "fee string, f string")
    got = [r[0] for r in df.select(annualize_fee("fee", "f")).collect()]
    assert [None if v is None else float(v) for v in got] == [
        10.0, 120.0, 480.0, 2640.0, 21120.0, None, None, None]


def test_bu_label_and_format(spark):
    df = spark.createDataFrame([(None, "Alpha", Decimal("2.5")), ("7", None, Decimal("1234567.5")),
                                (None, None, None), ("", "", Decimal("-0.4")),
                                ("", "", Decimal("-1234567.5"))],
                               "c string, n string, a decimal(18,4)")
    got = [(r[0], r[1]) for r in df.select(bu_label("c", "n"), format_amount("a")).collect()]
    assert got == [(" / Alpha", "2"), ("7 / ", "1,234,568"), (" / ", None), (" / ", "0"),
                   (" / ", "-1,234,568")]


def test_serial_dates_and_period_keys(spark):
    got = one_column(spark, [45292.75, None, float("nan"), 44927.0], serial_to_date, "double")
    assert got == [dt.date(2024, 1, 1), None, None, dt.date(2023, 1, 1)]
    df = spark.createDataFrame([("March", "2025"), ("march", "2025"), ("Marzo", "2025"),
                                ("March", "25")], "m string, y string")
    assert [r[0] for r in df.select(period_key("m", "y")).collect()] == [
        "2025-03", "2025-03", None, None]


def test_precedence_rules(spark):
    pop = pay_rows({
        "salary_feed": feed(spark, "salary_feed", [
            dict(row_seq=1, employee_id=7), dict(row_seq=2, employee_id=8),
            dict(row_seq=3, employee_id=8), dict(row_seq=4), dict(row_seq=5)]),
        "host_feed": feed(spark, "host_feed", [dict(row_seq=1, employee_id=7)]),
        "overseas_feed": feed(spark, "overseas_feed", [dict(row_seq=1, employee_id=7),
                                                       dict(row_seq=2)]),
        "retainer_feed": feed(spark, "retainer_feed", [dict(row_seq=1, raw_id="PS-7")]),
    })
    got = {r.employee_id: (r.source, r.row_seq) for r in resolve_precedence(pop).collect()}
    assert got == {7: ("Retainers", 1), 8: ("Active", 3), None: ("OverseasCompensation", 2)}


def test_latest_increment_rules(spark):
    inc = feed(spark, "increments", [
        dict(employee_id=1, year=None, increment_strata="A"),
        dict(employee_id=1, year=2020, increment_strata="B"),
        dict(employee_id=2, year=2024, increment_strata="A"),
        dict(employee_id=2, year=2025, increment_strata=None)])
    got = {r.employee_id: (r.year, r.increment_strata) for r in latest_increment(inc).collect()}
    assert got == {1: (2020, "B"), 2: (2025, None)}


def test_currency_match_is_exact(spark):
    rates = spark.createDataFrame([("USD", Decimal(1)), ("INR", Decimal("0.012"))],
                                  "currency string, rate decimal(19,10)")
    s = feed(spark, "salary_feed", [dict(currency="INR"), dict(currency="usd", ctc=5),
                                    dict(currency="INR", ctc=100)])
    got = [(r.fx_rate, r.ctc_usd) for r in convert_currency(s, rates).orderBy("row_seq").collect()]
    assert got[0] == (None, None) and got[1] == (None, None)
    assert float(got[2][1]) == 1.2


def test_promotion_pairs_and_level_duplicates(spark):
    p = feed(spark, "promotions", [dict(employee_id=1), dict(employee_id=1, promotion_grade="")])
    s = feed(spark, "salary_feed", [dict(employee_id=1, grade="G1"),
                                    dict(employee_id=1, grade="G2")])
    pairs = fill_promotion_grade(p, s)
    assert pairs.count() == 4
    assert sorted(r.promotion_grade for r in pairs.collect()) == ["G1", "G1", "G2", "G2"]
    levels = lookup(spark, "grade_levels", [("G1", "L1"), ("G1", "L9"), (None, "L0")])
    emp = spark.createDataFrame([("G1",), (None,), ("G7",)], "grade string")
    got = sorted((r.grade or "", r.level or "") for r in attach_level(emp, levels).collect())
    assert got == [("", "L0"), ("G1", "L1"), ("G1", "L9"), ("G7", "")]
