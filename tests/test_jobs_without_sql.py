"""Jobs whose results are approximate or stored, checked against brute force, round trips
and plain SQL on the small tables; and checks of the physical plans."""

from __future__ import annotations

import pytest

from payfold.plans import consolidation as C
from payfold.plans import history_jobs as H
from payfold.plans import reference_sql as R
from payfold.plans import salary_reports as S
from payfold.streaming import uploads as U
from tests.compare import assert_same, duck_rows

CURRENT_SALARY_ROWS = """SELECT period, row_seq, uploaded_at FROM salary_feed s
WHERE uploaded_at = (SELECT max(uploaded_at) FROM salary_feed u WHERE u.period = s.period)"""

CURRENT_SALARY_HEADCOUNT = """SELECT period, count(*) AS rows, count(DISTINCT employee_id) AS employees,
       coalesce(sum(ctc), 0)::DECIMAL(38,4) AS sum_ctc, max(uploaded_at) AS as_of
FROM salary_feed s
WHERE uploaded_at = (SELECT max(uploaded_at) FROM salary_feed u WHERE u.period = s.period)
GROUP BY period"""

CURRENT_FEED_ROWS = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, period, row_seq FROM {t} s
        WHERE uploaded_at = (SELECT max(uploaded_at) FROM {t} u WHERE u.period = s.period)"""
    for t in ("salary_feed", "roster", "host_feed", "overseas_feed", "retainer_feed",
              "promotions", "increments"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _sorted_by_period(root, value_sql):
    _, rows = duck_rows(root, value_sql)
    out = {}
    for period, v in rows.elements():
        out.setdefault(period, []).append(v)
    return {p: sorted(v) for p, v in out.items()}


def _within_rank(values, v, q, slack=0.01):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-6 * max(1.0, abs(x))]
    return any(abs(r - q * n) <= slack * n + 1 for r in ranks)


def test_approx_usd_median_is_a_near_middle_value(spark, root):
    vals = _sorted_by_period(root, f"WITH {R.SALARY_SUMMARY} SELECT period, ctc_usd::DOUBLE "
                                   "FROM ss WHERE ctc_usd IS NOT NULL")
    got = {r.period: r.median_usd for r in S.approx_usd_median_job(spark, root).collect()}
    assert set(got) == set(vals)
    for p, v in got.items():
        assert _within_rank(vals[p], v, 0.5), p


def test_approx_quantiles_are_near_their_ranks(spark, root):
    vals = {}
    _, rows = duck_rows(root, f"WITH {R.SALARY_SUMMARY} SELECT period, country, ctc::DOUBLE FROM ss "
                              "WHERE ctc IS NOT NULL AND country IS NOT NULL")
    for p, c, v in rows.elements():
        vals.setdefault((p, c), []).append(v)
    got = S.approx_ctc_quantiles_job(spark, root).collect()
    assert {(r.period, r.country) for r in got} == set(vals)
    for r in got:
        xs = sorted(vals[(r.period, r.country)])
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(xs, float(v), q), (r.period, r.country, q)


def test_approx_distinct_employees_within_two_percent(spark, root):
    exact_sql = f"""WITH {R.POPULATION} SELECT period, count(DISTINCT employee_id) FROM pop
                    GROUP BY period"""
    _, rows = duck_rows(root, exact_sql)
    exact = dict(rows.elements())
    got = {r.period: r.employees for r in H.approx_distinct_employees(spark, root).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.02 * n, p


def test_stream_jobs_equal_current_rows(spark, root):
    assert_same(U.stream_upload_resolution(spark, root), root, CURRENT_SALARY_ROWS)
    assert_same(U.stream_headcount_by_period(spark, root), root, CURRENT_SALARY_HEADCOUNT)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_is_jvm_only_and_limits_before_shuffle(spark, data_root):
    plan = _plan(C.summary_job(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(uploaded_at), IsNotNull(period), In(period" in plan


def test_numbering_does_not_run_a_month_in_one_task(spark, data_root):
    plan = _plan(S.sorted_summary_job(spark, f"{data_root}/sf0.001"))
    assert "Window [row_number()" not in plan
