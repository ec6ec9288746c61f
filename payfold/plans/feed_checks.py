"""Jobs that check the feeds before and after a build: duplicates, roster and lookup gaps,
unconvertible currencies, quarantine, upload timeliness and period readiness, plus the
roster-based filter panel (facet values and the experience range)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.operators.analytics import experience_bounds, facet_values, filter_experience
from payfold.operators.history import changed_periods, readiness, upload_index, upload_timeliness
from payfold.operators.populations import retainer_ids, retainer_pay_rows, roster_first_rows
from payfold.operators.quality import (duplicate_ids, feed_quality, grade_level_gaps,
                                       missing_rates, quarantine_reasons, roster_gaps)
from payfold.plans.inputs import load_rates
from payfold.schemas import ALL_FEEDS, PAY_FEEDS, REQUIRED_FEEDS
from payfold.session import work_dir
from payfold.sources.tables import FeedSet, read_table

READINESS_LABELS = {"salary_feed": "salary", "roster": "roster", "host_feed": "host",
                    "overseas_feed": "overseas", "retainer_feed": "retainers",
                    "promotions": "promotions", "increments": "increments"}

# Facets of the filter panel drawn from the roster.
ROSTER_FACETS = ("work_site", "gender", "job_family", "company_code", "country", "grade",
                 "bu_code", "bu_name")


def _current(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    fs = FeedSet(spark, root)
    fs.resolve(names)
    out = {n: fs.current(n) for n in names}
    if "retainer_feed" in out:
        out["retainer_feed"] = retainer_ids(out["retainer_feed"])
    return out


def duplicate_employee_rows(spark: SparkSession, root: str) -> DataFrame:
    """Employee numbers repeated within one current upload, for five feeds."""
    names = ["salary_feed", "roster", "host_feed", "overseas_feed", "retainer_feed"]
    return duplicate_ids(_current(spark, root, names))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pay feed and period: rows, missing IDs and cost, unconvertible currency and
    repeated IDs among current rows."""
    cur = _current(spark, root, PAY_FEEDS)
    cur["retainer_feed"] = retainer_pay_rows(cur["retainer_feed"])
    return feed_quality(cur, load_rates(spark, root))


def roster_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Paid employees missing from the same period's current roster."""
    cur = _current(spark, root, ["salary_feed", "host_feed", "overseas_feed", "roster"])
    roster = cur.pop("roster")
    return roster_gaps(cur, roster)


def unmapped_grades(spark: SparkSession, root: str) -> DataFrame:
    """Roster grades per period the grade lookup cannot map to a level."""
    first = roster_first_rows(FeedSet(spark, root).current("roster"))
    return grade_level_gaps(first, read_table(spark, root, "grade_levels"))


def missing_fx_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Currencies used by current pay rows that have no US-dollar rate."""
    return missing_rates(_current(spark, root, PAY_FEEDS), load_rates(spark, root))


def quarantine_salary_rows(spark: SparkSession, root: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Flag current salary rows that cannot enter the summary cleanly, and store these.

    The flagged rows with their reasons replace the table at ``quarantine_path`` (a new folder
    under the shared folder when omitted), so a rerun neither repeats rows nor keeps rows that
    have since become clean. Returns every row with its reasons.
    """
    flagged = quarantine_reasons(FeedSet(spark, root).current("salary_feed"), load_rates(spark, root))
    (flagged.where("quarantined").drop("quarantined").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("period")
     .parquet(quarantine_path or work_dir(spark, "salary_quarantine")))
    return flagged.select("row_seq", "period", "reasons", "quarantined")


def clean_salary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current salary rows with no quarantine reason, the ones a summary should use."""
    flagged = quarantine_reasons(FeedSet(spark, root).current("salary_feed"),
                                 load_rates(spark, root))
    return flagged.where(~F.col("quarantined")).drop("reasons", "quarantined")


def all_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The upload index of the feeds that ``root`` holds (every upload, not just current ones)."""
    feeds = FeedSet(spark, root)
    return upload_index({n: read_table(spark, root, n) for n in ALL_FEEDS if feeds.has(n)})


def late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with its delay after the period and its sequence in the period."""
    return upload_timeliness(all_uploads(spark, root))


def period_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per period: which feeds are present and whether a summary can be built."""
    return readiness(all_uploads(spark, root), ALL_FEEDS, REQUIRED_FEEDS, READINESS_LABELS)


# The end of the last completed build the standard rebuild check compares against.
LAST_RUN = dt.datetime(2025, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def periods_to_rebuild(spark: SparkSession, root: str,
                       last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """Periods with an upload after ``last_run``, the feeds changed and readiness.

    ``last_run`` must be time-zone aware. Readiness counts every upload of the period.
    """
    uploads = all_uploads(spark, root)
    since = F.timestamp_micros(F.lit(int(last_run.timestamp() * 1_000_000)))
    ready = readiness(uploads, ALL_FEEDS, REQUIRED_FEEDS, READINESS_LABELS) \
        .select("period", "ready")
    return changed_periods(uploads, since).join(ready, "period", "left") \
        .select("period", "changed_feeds", "ready")


def roster_facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct values of each roster facet over all current roster rows."""
    return facet_values(FeedSet(spark, root).current("roster"), ROSTER_FACETS)


def roster_experience_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Default experience range per period over current roster rows."""
    return experience_bounds(FeedSet(spark, root).current("roster"))


def roster_in_experience_range(spark: SparkSession, root: str) -> DataFrame:
    """Roster employees inside their period's default experience range."""
    roster = FeedSet(spark, root).current("roster")
    first = roster_first_rows(roster)
    kept = filter_experience(first, bounds=experience_bounds(roster))
    return kept.select("period", "row_seq", "employee_id")
