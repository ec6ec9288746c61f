"""Summaries with many promotions and salary rows without an employee number."""

from __future__ import annotations

from collections import Counter

import pytest
from payfold.plans.inputs import PayInputs
from payfold.plans.summary import build_summary, counted_summary, summary_frame
from payfold.sources.fx import parse_rate_lines
from tests.rows import feed, lookup


@pytest.fixture(scope="module")
def inputs(spark):
    """150 promotions and 160 salary rows without an employee number give 24,000 pairs."""
    salary = [dict(grade=f"G{i % 2}", country="India", currency="INR", ctc=100 + i) for i in range(160)]
    promotions = [dict(promotion_grade=["G1", "", None][i % 3], promotion_serial=45000) for i in range(150)]
    return PayInputs(
        salary=feed(spark, "salary_feed", [*salary, dict(employee_id=1, country="India", currency="INR", ctc=7)]),
        roster=feed(spark, "roster", [dict(employee_id=1, grade="G1")]), host=feed(spark, "host_feed", []),
        overseas=feed(spark, "overseas_feed", []),
        promotions=feed(spark, "promotions", [*promotions, dict(employee_id=1, promotion_serial=45001)]),
        rates=parse_rate_lines(lookup(spark, "fx_lines", [(1, "INR\tx\tUSD\tx\tx\t0.012")])),
        grade_levels=lookup(spark, "grade_levels", [("G0", "L1"), ("G1", "L2")]))


def test_equal_pairings_are_counted_and_none_is_lost(inputs):
    columns = ["employee_id", "promotion_grade", "promotion_date", "level"]
    expected = Counter(map(tuple, summary_frame(inputs).select(*columns).collect()))
    assert sum(expected.values()) == 150 * 160 + 1
    assert Counter(map(tuple, build_summary(inputs).select(*columns).collect())) == expected
    assert counted_summary(inputs).count() < 10
