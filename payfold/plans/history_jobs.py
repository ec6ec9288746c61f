"""Jobs over months: population changes, cost changes, restatements, and the type-2 history and
current attributes of employees over stored roster months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payfold.operators.analytics import approx_distinct
from payfold.operators.history import (PLACEHOLDER_ID, attribute_versions, last_two_uploads,
                                       latest_attributes, month_over_month, population_changes,
                                       restatement_diff)
from payfold.operators.populations import (last_rows, pay_rows, resolve_precedence,
                                           retainer_ids, roster_first_rows)
from payfold.operators.ranking import top_row
from payfold.schemas import FEED_SCHEMAS, PAY_FEEDS, REPORT_MONTHS
from payfold.session import work_dir
from payfold.sources.month_merges import merge_months
from payfold.sources.tables import FeedSet, read_table
from payfold.sources.upload_log import store_uploads, stored_uploads


def joiners_and_leavers(spark: SparkSession, root: str, first: str = REPORT_MONTHS[0],
                        last: str = REPORT_MONTHS[1]) -> DataFrame:
    """Employees joining or leaving the consolidated population month over month.

    The months run from ``first`` to ``last``. One without pay rows has an empty population:
    everyone leaves in it, and those who return join in the month after.
    """
    fs = FeedSet(spark, root)
    fs.resolve(PAY_FEEDS)
    winners = resolve_precedence(pay_rows({n: fs.current(n) for n in PAY_FEEDS}))
    # Precedence keeps one row per employee and month, so members are already unique.
    return population_changes(winners.select("period", "employee_id"), first, last, unique=True)


def ctc_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each salaried employee's cost against the month before (last row per month)."""
    salary = FeedSet(spark, root).current("salary_feed") \
        .where(F.col("employee_id").isNotNull())
    rows = last_rows(salary).select("period", "employee_id", "ctc")
    out = month_over_month(rows, "ctc", "change")
    return out.select("period", "employee_id", "ctc", "prev_ctc",
                      F.col("change").cast("decimal(19,4)").alias("change"))


def upload_restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Employees added, removed or re-costed by each period's latest salary correction."""
    salary = last_two_uploads(read_table(spark, root, "salary_feed"))
    rows = top_row(salary.where(F.col("employee_id").isNotNull()),
                   ["period", "upload", "employee_id"], [F.desc("row_seq")])
    return restatement_diff(rows.select("period", "upload", "employee_id", "ctc"))


ROSTER_MONTH = StructType([f for f in FEED_SCHEMAS["roster"] if f.name in (
    "employee_id", "period", "uploaded_at", "work_site", "grade", "bu_code", "country", "experience")])
VERSION = StructType([ROSTER_MONTH["employee_id"], *(StructField(c, StringType()) for c in (
    "valid_from", "valid_to", "grade", "bu_code", "country"))])
ATTRIBUTES = StructType([ROSTER_MONTH["employee_id"], StructField("last_period", StringType()),
                         *(ROSTER_MONTH[c] for c in ("work_site", "grade", "bu_code", "country", "experience"))])


def store_roster_months(spark: SparkSession, root: str, path: str) -> None:
    """Add the current roster months of ``root`` to the upload log at ``path``.

    Each month keeps the values of its newest upload, whichever came first: a correction
    replaces the month's values and removes people that it no longer lists, and a month that is
    applied again changes nothing.
    """
    first = roster_first_rows(FeedSet(spark, root).current("roster"))
    months = (first.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != F.lit(PLACEHOLDER_ID)))
              .select(*ROSTER_MONTH.names))
    stored = stored_uploads(spark, path, ROSTER_MONTH)
    if stored is not None:
        applied = stored.select("period", "uploaded_at").distinct()
        months = months.join(F.broadcast(applied), ["period", "uploaded_at"], "left_anti")
    store_uploads(months, path)


def employee_attribute_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Type-2 history of grade, BU code and country, kept under ``store``.

    The roster months of ``root`` are merged into the stored history (in a new folder under the
    shared one when ``store`` is omitted). A new month extends or closes employees' newest versions;
    closed ones are neither read for it nor written again. A correction, or a month that arrives
    late, repeats the merges from that month on.
    """
    store = store or work_dir(spark, "employee_attribute_history")
    store_roster_months(spark, root, f"{store}/months")
    return merge_months(spark, f"{store}/months", ROSTER_MONTH, f"{store}/versions", VERSION,
                        lambda current, months: attribute_versions(months, current=current))


def employee_current_attributes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One row per employee with attributes from their latest roster month, kept under ``store``.

    Months are merged as in ``employee_attribute_history``, which may share the folder.
    """
    def upsert(current: DataFrame | None, months: DataFrame) -> DataFrame:
        rows = months.select("employee_id", "period", *ATTRIBUTES.names[2:])
        if current is not None:
            rows = rows.unionByName(current.withColumnRenamed("last_period", "period"))
        return latest_attributes(rows).withColumn("is_current", F.lit(True))

    store = store or work_dir(spark, "employee_current_attributes")
    store_roster_months(spark, root, f"{store}/months")
    return merge_months(spark, f"{store}/months", ROSTER_MONTH, f"{store}/attributes", ATTRIBUTES,
                        upsert).drop("is_current")


def approx_distinct_employees(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct employees paid per period across the four populations."""
    fs = FeedSet(spark, root)
    fs.resolve(PAY_FEEDS)
    ids = [fs.current(n).select("period", "employee_id") for n in PAY_FEEDS[:3]]
    ids.append(retainer_ids(fs.current("retainer_feed")).select("period", "employee_id"))
    out = ids[0]
    for d in ids[1:]:
        out = out.unionByName(d)
    return approx_distinct(out, ["period"], "employee_id", "employees")
