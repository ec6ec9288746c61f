"""Storage round trips, the empty-write refusal, the upload streams and the stored
history merges, on small hand-built tables in a fresh folder per test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from payfold.operators.history import attribute_versions, last_two_uploads, restatement_diff
from payfold.plans.history_jobs import employee_attribute_history, employee_current_attributes
from payfold.streaming import uploads
from payfold.streaming.uploads import (apply_upload_batch, current_salary_rows, headcount,
                                       start_live_headcount, start_upload_resolution)
from tests.rows import feed


def fresh() -> str:
    return tempfile.mkdtemp(prefix="payfold-test-")


def _uploads(spark, folder):
    """Three salary uploads of two periods, written as separate files, newest first."""
    t = dt.datetime
    ups = [("2025-01", t(2025, 3, 1), [1, 2, 3]),    # correction of January
           ("2025-01", t(2025, 2, 5), [1, 2]),       # original January upload, arrives late
           ("2025-02", t(2025, 3, 6), [5, 6])]
    paths = []
    seq = 0
    for i, (p, ts, ids) in enumerate(ups):
        rows = []
        for e in ids:
            seq += 1
            rows.append(dict(row_seq=seq, employee_id=e, ctc=100 * e))
        path = f"{folder}/upload-{i}"
        feed(spark, "salary_feed", rows, p, ts).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_applies_uploads_in_any_order_and_resumes(spark):
    base = fresh()
    landing = f"{base}/landing"
    staged = _uploads(spark, f"{base}/staged")
    current, ck = f"{base}/current", f"{base}/checkpoint"
    import shutil
    # First run sees only the correction; a restart from the checkpoint sees the rest.
    shutil.copytree(staged[0], f"{landing}/a")
    start_upload_resolution(spark, f"{landing}/*/*.parquet", current, ck, 1).awaitTermination()
    shutil.copytree(staged[1], f"{landing}/b")
    shutil.copytree(staged[2], f"{landing}/c")
    start_upload_resolution(spark, f"{landing}/*/*.parquet", current, ck, 1).awaitTermination()
    got = current_salary_rows(spark, current)
    assert sorted((r.period, r.employee_id) for r in got.collect()) == [
        ("2025-01", 1), ("2025-01", 2), ("2025-01", 3), ("2025-02", 5), ("2025-02", 6)]


def test_live_headcount_retracts_replaced_upload(spark):
    base = fresh()
    staged = _uploads(spark, f"{base}/staged")
    import shutil
    landing = f"{base}/landing"
    for i, p in enumerate([staged[1], staged[0], staged[2]]):
        shutil.copytree(p, f"{landing}/{i}")
    q = start_live_headcount(spark, f"{landing}/*/*.parquet", f"{base}/current",
                             f"{base}/headcount", f"{base}/ck", 1)
    q.awaitTermination()
    got = {r.period: (r.rows, r.employees, float(r.sum_ctc))
           for r in spark.read.parquet(f"{base}/headcount").collect()}
    assert got == {"2025-01": (3, 3, 600.0), "2025-02": (2, 2, 1100.0)}
    direct = {r.period: r.rows for r in headcount(current_salary_rows(spark, f"{base}/current")).collect()}
    assert direct == {"2025-01": 3, "2025-02": 2}


def _split_upload(spark, landing):
    """One January upload of four rows in two files."""
    for i, ids in enumerate([[1, 2], [3, 4]]):
        rows = [dict(row_seq=10 * i + e, employee_id=e, ctc=100 * e) for e in ids]
        feed(spark, "salary_feed", rows, "2025-01").coalesce(1).write.parquet(f"{landing}/{i}")


def test_an_upload_split_over_batches_is_kept_whole(spark):
    base = fresh()
    _split_upload(spark, f"{base}/landing")
    start_live_headcount(spark, f"{base}/landing/*/*.parquet", f"{base}/current", f"{base}/headcount",
                         f"{base}/ck", 1).awaitTermination()
    assert sorted(r.employee_id for r in current_salary_rows(spark, f"{base}/current").collect()) == [1, 2, 3, 4]
    assert [(r.period, r.rows) for r in spark.read.parquet(f"{base}/headcount").collect()] == [("2025-01", 4)]


def test_a_stop_between_the_two_writes_is_made_up_for(spark, monkeypatch):
    base = fresh()
    _split_upload(spark, f"{base}/landing")
    start = lambda: start_live_headcount(spark, f"{base}/landing/*/*.parquet", f"{base}/current",
                                         f"{base}/headcount", f"{base}/ck")

    def stop(*_):
        raise RuntimeError("stopped before the headcount was written")

    with monkeypatch.context() as broken:
        broken.setattr(uploads, "headcount", stop)
        with pytest.raises(Exception, match="stopped before"):
            start().awaitTermination()
    start().awaitTermination()
    assert current_salary_rows(spark, f"{base}/current").count() == 4
    assert [(r.period, r.rows) for r in spark.read.parquet(f"{base}/headcount").collect()] == [("2025-01", 4)]


def test_a_batch_applied_twice_is_stored_once(spark):
    path = f"{fresh()}/current"
    batch = feed(spark, "salary_feed", [dict(row_seq=1, employee_id=1)], "2025-01")
    for _ in range(2):
        assert apply_upload_batch(batch, 7, path) == ["2025-01"]
    assert current_salary_rows(spark, path).count() == 1


def test_versions_are_runs_of_equal_months(spark):
    rows = [(1, "2025-01", "G1", "B1", "IN"), (1, "2025-02", "G1", "B1", "IN"),
            (1, "2025-03", "G2", "B1", "IN"), (1, "2025-05", "G2", "B1", "IN"),
            (2, "2025-02", None, "B2", "GB"), (2, "2025-03", None, "B2", "GB")]
    months = spark.createDataFrame(rows, "employee_id bigint, period string, grade string, "
                                         "bu_code string, country string")
    assert sorted(tuple(r) for r in attribute_versions(months).collect()) == [
        (1, "2025-01", "2025-02", "G1", "B1", "IN", False),
        (1, "2025-03", "2025-03", "G2", "B1", "IN", False),
        (1, "2025-05", "2025-05", "G2", "B1", "IN", True),
        (2, "2025-02", "2025-03", None, "B2", "GB", True)]


def _rosters(spark):
    """Folders with one roster upload each: January, its correction, and February."""
    t = dt.datetime
    ups = {"january": ("2025-01", t(2025, 2, 5), [(1, "G1"), (2, "G1"), (3, "G1")]),
           "corrected": ("2025-01", t(2025, 3, 1), [(1, "G2"), (2, "G1")]),
           "february": ("2025-02", t(2025, 3, 5), [(1, "G2")])}
    base = fresh()
    for name, (period, at, people) in ups.items():
        rows = [dict(row_seq=i, employee_id=e, grade=g) for i, (e, g) in enumerate(people)]
        feed(spark, "roster", rows, period, at).write.parquet(f"{base}/{name}/roster.parquet")
    return base


@pytest.mark.parametrize("order", [["january", "corrected", "february"], ["february", "corrected", "january"],
                                   ["corrected", "january", "corrected", "february"]])
def test_corrections_reach_the_stored_history_in_any_order(spark, order):
    root, months = _rosters(spark), f"{fresh()}/months"
    for name in order:
        history = employee_attribute_history(spark, f"{root}/{name}", months)
    assert sorted((r.employee_id, r.valid_from, r.valid_to, r.grade, r.is_current) for r in history.collect()) == [
        (1, "2025-01", "2025-02", "G2", True), (2, "2025-01", "2025-01", "G1", True)]
    latest = employee_current_attributes(spark, f"{root}/{order[0]}", months)
    assert sorted((r.employee_id, r.last_period, r.grade) for r in latest.collect()) == [
        (1, "2025-02", "G2"), (2, "2025-01", "G1")]


def test_a_new_month_leaves_closed_versions_alone(spark):
    base, store = fresh(), f"{fresh()}/history"
    months = {"2025-01": [(1, "G1"), (2, "G1"), (3, "G1")], "2025-02": [(1, "G2"), (2, "G1")],
              "2025-03": [(1, "G2"), (2, "G3"), (3, "G1")]}
    written = []
    for number, (period, people) in enumerate(months.items(), 2):
        rows = [dict(row_seq=i, employee_id=e, grade=g) for i, (e, g) in enumerate(people)]
        feed(spark, "roster", rows, period, dt.datetime(2025, number, 5)).write.parquet(f"{base}/{period}/roster.parquet")
        for _ in range(2):  # The second time nothing is new.
            history = employee_attribute_history(spark, f"{base}/{period}", store)
        written.append({(r.merge[:7], r.employee_id, r.valid_from, r.valid_to) for r in
                        spark.read.parquet(f"{store}/versions/rows").where("not is_current").collect()})
    assert written == [set(), {("2025-02", 1, "2025-01", "2025-01")},
                       {("2025-02", 1, "2025-01", "2025-01"), ("2025-03", 2, "2025-01", "2025-02"),
                        ("2025-03", 3, "2025-01", "2025-01")}]
    assert spark.read.parquet(f"{store}/versions/merges").count() == 3
    assert sorted((r.employee_id, r.valid_from, r.valid_to, r.grade, r.is_current) for r in history.collect()) == [
        (1, "2025-01", "2025-01", "G1", False), (1, "2025-02", "2025-03", "G2", True),
        (2, "2025-01", "2025-02", "G1", False), (2, "2025-03", "2025-03", "G3", True),
        (3, "2025-01", "2025-01", "G1", False), (3, "2025-03", "2025-03", "G1", True)]


def test_an_upload_without_ids_counts_as_the_one_before(spark):
    t = dt.datetime
    ups = [feed(spark, "salary_feed", [dict(employee_id=e, ctc=c)], "2025-01", at)
           for e, c, at in [(1, 100, t(2025, 2, 1)), (None, 100, t(2025, 2, 2)), (1, 200, t(2025, 2, 3))]]
    rows = last_two_uploads(ups[0].unionByName(ups[1]).unionByName(ups[2])).where("employee_id is not null")
    got = restatement_diff(rows.select("period", "upload", "employee_id", "ctc")).collect()
    assert [(r.employee_id, r.change) for r in got] == [(1, "added")]


def test_summary_can_skip_quarantined_salary_rows(spark, data_root):
    from payfold.plans.inputs import load_inputs
    from payfold.plans.summary import build_summary
    root = f"{data_root}/sf0.001"
    clean = build_summary(load_inputs(spark, root, drop_quarantined=True))
    active = clean.where(F.col("source") == "Active")
    assert active.where(F.col("employee_id").isNull() | F.col("ctc").isNull()
                        | F.col("ctc_usd").isNull()).count() == 0


def test_quarantine_holds_only_quarantined_rows_and_forgets_clean_ones(spark):
    from payfold.plans.feed_checks import quarantine_salary_rows
    base = fresh()
    for name, cost in (("bad", None), ("good", 100)):
        rows = [dict(employee_id=1, ctc=cost, currency="USD"), dict(employee_id=None, ctc=5, currency="USD")]
        feed(spark, "salary_feed", rows[:1], "2025-01").unionByName(feed(spark, "salary_feed", [
            dict(row_seq=9, **rows[1])], "2025-02")).write.parquet(f"{base}/{name}/salary_feed.parquet")
        spark.createDataFrame([(1, "From\tTo"), (2, "USD\tx\tUSD\tx\tx\t1.0")], "line_no bigint, line string") \
            .write.parquet(f"{base}/{name}/fx_lines.parquet")
    path = f"{base}/quarantine"
    stored = lambda: sorted((r.period, r.row_seq, r.reasons) for r in spark.read.parquet(path).collect())
    for _ in range(2):
        assert quarantine_salary_rows(spark, f"{base}/bad", path).count() == 2
        assert stored() == [("2025-01", 1, ["null_ctc"]), ("2025-02", 9, ["null_id"])]
    quarantine_salary_rows(spark, f"{base}/good", path)
    assert stored() == [("2025-02", 9, ["null_id"])]


def test_cost_bridge_explains_every_change(spark, data_root):
    from payfold.plans.consolidation import consolidated_pay, usd_cost_bridge
    root = f"{data_root}/sf0.001"
    months = {f"2025-{m:02d}": {} for m in range(1, 13)}
    for r in consolidated_pay(spark, root).where("employee_id is not null").collect():
        months[r.period][r.employee_id] = (r.source, r.ctc_usd)
    names, found = list(months), {r.period: r.asDict() for r in usd_cost_bridge(spark, root).collect()}
    assert sorted(found) == names[1:]
    for before, month in zip(names, names[1:]):
        old, new = months[before], months[month]
        sums = dict.fromkeys(["joined", "left", "gap", "moved", "changed"], 0)
        for e in old.keys() | new.keys():
            a, b = old.get(e), new.get(e)
            cause = ("joined" if not a else "left" if not b else "gap" if (a[1] is None) != (b[1] is None)
                     else "moved" if a[0] != b[0] else "changed")
            sums[cause] += (b and b[1] or 0) - (a and a[1] or 0)
        row = found[month]
        assert {c: row[f"{c}_usd"] for c in sums} == sums
        assert row["opening_usd"] + sum(sums.values()) == row["closing_usd"]
