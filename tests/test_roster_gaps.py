"""Paid employees whom the roster lacks."""

from __future__ import annotations

from payfold.operators.quality import roster_gaps
from tests.rows import feed


def test_roster_gaps_come_from_one_aggregation(spark):
    roster = feed(spark, "roster", [dict(employee_id=1), dict(employee_id=1), dict()])
    feeds = {"salary_feed": feed(spark, "salary_feed", [dict(employee_id=i) for i in (1, 2, 2, None)]),
             "host_feed": feed(spark, "host_feed", [dict(employee_id=i) for i in (2, 3)])}
    gaps = roster_gaps(feeds, roster)
    assert gaps.columns == ["feed", "period", "employee_id", "rows"]
    assert sorted(map(tuple, gaps.collect())) == [
        ("host_feed", "2025-01", 2, 1), ("host_feed", "2025-01", 3, 1), ("salary_feed", "2025-01", 2, 2)]
    assert "Join" not in gaps._jdf.queryExecution().executedPlan().toString()
