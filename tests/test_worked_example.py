"""A small summary worked out by hand from the pay rules, end to end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payfold.operators.analytics import experience_bounds, filter_experience, kpi_report
from payfold.plans.inputs import PayInputs
from payfold.plans.summary import build_summary
from payfold.schemas import SUMMARY_COLUMNS
from payfold.sources.fx import parse_rate_lines
from tests.rows import feed, lookup

RATE_LINES = [(0, "From\tx\tTo\tx\tx\tRate"), (1, "INR\tx\tUSD\tx\tx\t0.012"),
              (2, "EUR\tx\tUSD\tx\tx\t1.10"), (3, "EUR\tx\tUSD\tx\tx\t1.25"),
              (4, "EUR\tx\tUSD\tx\tx\tbad"), (5, "GBP\tx\tEUR\tx\tx\t1.15"),
              (6, "GBP\tx\tUSD"), (7, "USD\tx\tUSD\tx\tx\t1"),
              (8, "JPY\tx\tUSD\tx\tx\t0.0067\textra")]
LEVELS = [("G0", "L1"), ("G1", "L1"), ("G2", "L2"), ("G3", "L2"), ("G4", "L3")]


@pytest.fixture(scope="module")
def inputs(spark):
    roster = feed(spark, "roster", [
        dict(employee_id=1, work_site="Offshore", experience=5, gender="F", grade="G2",
             bu_code="B1", bu_name="Alpha"),
        dict(employee_id=1, work_site="Onsite", experience=9),
        dict(employee_id=2, work_site="Onsite", experience=10, gender="M", grade="G2",
             bu_code="B2", bu_name="Beta"),
        dict(employee_id=3, work_site="Onsite", experience=12.5, gender="F", grade="G4",
             bu_code="B1", bu_name="Alpha"),
        dict(employee_id=9, work_site="Onsite", experience=30),
    ])
    salary = feed(spark, "salary_feed", [
        dict(employee_id=1, grade="G1", currency="INR", ctc=1_000_000, base_pay=800_000,
             pf=4_000, gratuity=1_000, variable_pay=100_000, other_benefits=12_000),
        dict(employee_id=2, grade="G0", currency="INR", ctc=2_000_000, base_pay=1_500_000),
        dict(employee_id=5, currency="GBP", ctc=50_000, base_pay=50_000),
    ])
    host = feed(spark, "host_feed", [dict(employee_id=2, currency="EUR", ctc=80_000, vc=8_000,
                                          bu_name="Gamma")])
    overseas = feed(spark, "overseas_feed", [
        dict(employee_id=3, currency="USD", ctc=120_000, fixed_pay=100_000,
             variable_comp=10_000, social_security=5_000)])
    retainers = feed(spark, "retainer_feed", [
        dict(raw_id="PS-004", currency="USD", fee_frequency=" weekly ", fee="1000"),
        dict(raw_id="4", currency="USD", fee_frequency="ANNUAL", fee="1")])
    promotions = feed(spark, "promotions", [
        dict(employee_id=1, promotion_grade="G0", promotion_serial=44927),
        dict(employee_id=1, promotion_serial=45292.75)])
    increments = feed(spark, "increments", [
        dict(employee_id=1, year=2024, increment_strata="B"),
        dict(employee_id=1, year=2025, increment_strata="A"),
        dict(employee_id=1, year=2025, increment_strata="C")])
    rates = parse_rate_lines(lookup(spark, "fx_lines", RATE_LINES))
    return PayInputs(salary=salary, roster=roster, host=host, overseas=overseas,
                     retainers=retainers, promotions=promotions, increments=increments,
                     rates=rates, grade_levels=lookup(spark, "grade_levels", LEVELS))


def test_rates_keep_last_valid_line(inputs):
    got = {r.currency: float(r.rate) for r in inputs.rates.collect()}
    assert got == {"INR": 0.012, "EUR": 1.25, "USD": 1.0, "JPY": 0.0067}


def test_summary_rows(inputs):
    s = build_summary(inputs)
    assert s.columns == ["period"] + [n for n, _ in SUMMARY_COLUMNS]
    rows = sorted(s.collect(), key=lambda r: (r.employee_id, str(r.promotion_date)))
    got = [(r.employee_id, r.source, r.bu_label, r.grade, r.level, r.promotion_grade,
            r.promotion_date, r.increment_strata,
            *[None if v is None else float(v) for v in
              (r.ctc, r.ctc_usd, r.variable_pay, r.retirals, r.fixed_pay, r.total_pay)])
           for r in rows]
    d = dt.date
    assert got == [
        (1, "Active", "B1 / Alpha", "G1", "L1", "G0", d(2023, 1, 1), "A",
         1e6, 12_000.0, 100_000.0, 60_000.0, 800_000.0, 960_000.0),
        (1, "Active", "B1 / Alpha", "G1", "L1", "G1", d(2024, 1, 1), "A",
         1e6, 12_000.0, 100_000.0, 60_000.0, 800_000.0, 960_000.0),
        (2, "HostCountry", "B2 / Gamma", "G2", "L2", None, None, None,
         80_000.0, 100_000.0, 8_000.0, None, 72_000.0, 88_000.0),
        (3, "OverseasCompensation", "B1 / Alpha", "G4", "L3", None, None, None,
         120_000.0, 120_000.0, None, None, 100_000.0, None),
        # Two retainer rows normalise to ID 4; the first row wins (1000 a week, 48 weeks).
        (4, "Retainers", " / ", None, None, None, None, None, 48_000.0, 48_000.0, None, None, None, None),
        (5, "Active", " / ", None, None, None, None, None,
         50_000.0, None, 0.0, 0.0, 50_000.0, 50_000.0),
    ]


def test_kpis_after_default_experience_filter(inputs):
    s = build_summary(inputs)
    kept = filter_experience(s, bounds=experience_bounds(s))
    assert sorted(r.employee_id for r in kept.collect()) == [1, 1, 2, 4, 5]
    k = kpi_report(kept).collect()[0]
    assert k.rows == 5
    assert (k.avg_usd, k.min_usd, k.max_usd, k.sum_usd) == (43_000.0, 12_000.0, 100_000.0, 172_000.0)
    assert k.median_usd == 30_000.0
    assert (k.sum_fixed, k.sum_total) == (1_722_000.0, 2_058_000.0)


def test_latest_promotion_mode_keeps_one_row(inputs):
    s = build_summary(inputs, promotions="latest")
    one = s.where(F.col("employee_id") == 1).collect()
    assert [(r.promotion_grade, r.promotion_date) for r in one] == [("G1", dt.date(2024, 1, 1))]


def test_optional_inputs_absent(inputs, spark):
    bare = PayInputs(salary=inputs.salary, roster=inputs.roster, host=inputs.host,
                     overseas=inputs.overseas)
    s = build_summary(bare)
    assert len(s.columns) == 25
    assert s.count() == 4
    assert s.where(F.col("ctc_usd").isNotNull() | F.col("level").isNotNull()).count() == 0


def test_required_feed_absent(inputs):
    broken = PayInputs(salary=inputs.salary, roster=inputs.roster, host=None,
                       overseas=inputs.overseas)
    with pytest.raises(ValueError, match="host"):
        build_summary(broken)


def test_report_without_rates_and_without_rows(inputs, spark):
    bare = PayInputs(salary=inputs.salary, roster=inputs.roster, host=inputs.host,
                     overseas=inputs.overseas)
    k = kpi_report(build_summary(bare)).collect()[0]
    assert k.sum_usd == 0.0 and k.avg_usd is None and k.median_usd is None
    assert kpi_report(build_summary(bare).where(F.lit(False))).count() == 0


def test_rows_without_ids_can_stand_alone(spark, data_root):
    from payfold.plans.inputs import load_inputs
    root = f"{data_root}/odd"
    grouped = build_summary(load_inputs(spark, root))
    alone = build_summary(load_inputs(spark, root), null_ids="keep")

    def rows(df):
        return sorted(map(str, df.where(F.col("employee_id").isNotNull()).collect()))

    assert rows(alone) == rows(grouped)
    loose = alone.where(F.col("employee_id").isNull())
    inputs = load_inputs(spark, root)
    from payfold.operators.enrich import attach_level
    from payfold.operators.populations import pay_rows
    loose_pay = pay_rows({"salary_feed": inputs.salary, "host_feed": inputs.host,
                          "overseas_feed": inputs.overseas, "retainer_feed": inputs.retainers}) \
        .where(F.col("employee_id").isNull())
    # Each row stands alone; only a grade listed twice in the lookup repeats it.
    expected = attach_level(loose_pay, inputs.grade_levels).count()
    assert loose.count() == expected > 0
    assert loose.where(F.col("promotion_date").isNotNull()
                       | F.col("work_site").isNotNull()).count() == 0
    with pytest.raises(ValueError, match="null_ids"):
        build_summary(inputs, null_ids="drop")
