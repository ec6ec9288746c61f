"""Properties on generated feeds: precedence winners follow the rule and do not depend on
partitioning or on losing rows; roster filling keeps every row; the exact median and row
positions equal a plain computation."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payfold.operators.enrich import enrich_from_roster
from payfold.operators.populations import SOURCE_RANKS, pay_rows, resolve_precedence
from payfold.operators.ranking import exact_median, number_within_groups
from tests.rows import feed

FEEDS = {"salary_feed": "Active", "host_feed": "HostCountry",
         "overseas_feed": "OverseasCompensation"}
ids = st.one_of(st.none(), st.integers(1, 6))
rows = st.lists(st.tuples(st.sampled_from(sorted(FEEDS)), ids, st.sampled_from(["2025-01", "2025-02"])),
                min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(spark, generated):
    by_feed = {n: [] for n in FEEDS}
    for i, (name, emp, period) in enumerate(generated):
        by_feed[name].append(dict(row_seq=i, employee_id=emp, period=period))
    frames = {}
    for name, rs in by_feed.items():
        parts = [feed(spark, name, [r for r in rs if r["period"] == p], p)
                 for p in ("2025-01", "2025-02")]
        frames[name] = parts[0].unionByName(parts[1])
    return pay_rows(frames)


def expected_winners(generated):
    best = {}
    for i, (name, emp, period) in enumerate(generated):
        key = (period, emp)
        cand = (SOURCE_RANKS[FEEDS[name]], i)
        if key not in best or cand > best[key]:
            best[key] = cand
    return {k: v[1] for k, v in best.items()}


@SETTINGS
@given(rows)
def test_precedence_matches_rule_under_any_partitioning(spark, generated):
    pop = build(spark, generated)
    want = expected_winners(generated)
    for df in (pop, pop.repartition(5), pop.repartition(3, "row_seq")):
        got = {(r.period, r.employee_id): r.row_seq for r in resolve_precedence(df).collect()}
        assert got == want


@SETTINGS
@given(rows, st.data())
def test_removing_a_losing_row_keeps_the_winners(spark, generated, data):
    want = expected_winners(generated)
    losers = [i for i in range(len(generated)) if i not in set(want.values())]
    if not losers:
        return
    drop = data.draw(st.sampled_from(losers))
    pop = build(spark, generated).where(F.col("row_seq") != drop)
    got = {(r.period, r.employee_id): r.row_seq for r in resolve_precedence(pop).collect()}
    assert got == want


@SETTINGS
@given(st.lists(ids, min_size=1, max_size=15), st.lists(ids, min_size=0, max_size=15))
def test_roster_fill_keeps_every_row(spark, salary_ids, roster_ids):
    salary = feed(spark, "salary_feed", [dict(employee_id=e) for e in salary_ids])
    roster = feed(spark, "roster", [dict(employee_id=e, grade=f"G{i}")
                                    for i, e in enumerate(roster_ids)])
    out = enrich_from_roster(salary, roster)
    assert out.count() == len(salary_ids)
    first = {}
    for i, e in enumerate(roster_ids):
        first.setdefault(e, f"G{i}")
    got = sorted(((r.employee_id or -1, r.grade or "") for r in out.collect()))
    assert got == sorted(((e or -1, first.get(e, "")) for e in salary_ids))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)),
                min_size=1, max_size=40))
def test_median_and_positions_match_plain_computation(spark, values):
    df = spark.createDataFrame(values, "g string, v int").repartition(4)
    med = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in values:
        groups.setdefault(g, []).append(v)
    assert med == {g: float(statistics.median(vs)) for g, vs in groups.items()}
    pos = number_within_groups(df.distinct(), ["g"], [F.col("v").asc()])
    got = sorted((r.g, r.v, r.position) for r in pos.collect())
    want = sorted((g, v, i) for g, vs in groups.items()
                  for i, v in enumerate(sorted(set(vs)), 1))
    assert got == want


def test_pairs_of_rows_without_ids_spread_over_tasks(spark):
    """Promotions and salary rows without an employee number pair up completely, in many tasks."""
    from payfold.operators.enrich import attach_promotions, fill_promotion_grade
    promotions = feed(spark, "promotions", [dict(row_seq=i, employee_id=None if i < 60 else 5) for i in range(61)])
    salary = feed(spark, "salary_feed", [dict(row_seq=i, employee_id=None, grade="G") for i in range(40)])
    pairs = fill_promotion_grade(promotions, salary).withColumn("promotion_row_seq", F.col("row_seq"))
    records = spark.createDataFrame([("2025-01", None), ("2025-01", 5), ("2025-01", 6), ("2025-02", None)],
                                    "period string, employee_id bigint")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = attach_promotions(records, pairs, ["promotion_row_seq", "salary_row_seq"]).select(
            "period", "employee_id", "promotion_row_seq", "salary_row_seq", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    got = sorted(tuple(-1 if v is None else v for v in r[:4]) for r in rows)
    assert got == sorted([("2025-01", -1, p, s) for p in range(60) for s in range(40)]
                         + [("2025-01", 5, 60, -1), ("2025-01", 6, -1, -1), ("2025-02", -1, -1, -1)])
    share = {t: sum(r.task == t for r in rows) for t in {r.task for r in rows}}
    assert len(share) >= 6 and max(share.values()) < len(rows) / 2


def test_tied_values_are_numbered_by_several_tasks(spark):
    rows = spark.range(4000).select("id", F.lit("2025-01").alias("period"), F.lit(5).alias("v"))
    got = number_within_groups(rows, ["period"], [F.col("v").asc()], few_groups=True).select(
        "position", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.position for r in got) == list(range(1, 4001))
    assert len({r.task for r in got}) > 4
