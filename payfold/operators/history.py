"""Month-over-month views and slowly changing history.

* population changes between consecutive months (joiners and leavers),
* cost changes per employee against the previous month,
* what a correction upload changed against the upload it replaced,
* upload timeliness and per-period readiness of the feeds,
* a type-2 history of roster attributes and a one-row-per-employee dimension, both
  maintained by merging new periods into stored tables.

Months are ``yyyy-MM`` keys; "the month before" is a calendar month, so a gap in the data
is a month with an empty population rather than a skipped comparison.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.functions import period_start, shift_period

PLACEHOLDER_ID = 9999999


def month_range(first: str, last: str) -> list[str]:
    """All ``yyyy-MM`` keys from ``first`` to ``last``, inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def population_changes(population: DataFrame, first: str, last: str,
                       unique: bool = False) -> DataFrame:
    """Joiners and leavers for each month after ``first`` up to ``last``.

    ``population`` holds ``(period, employee_id)`` members (``unique`` when each appears
    once, which saves a deduplication). A member of month m absent in m-1 'joined' in m; a
    member of m-1 absent in m 'left' in m.
    """
    pop = population.where(F.col("employee_id").isNotNull()).select("period", "employee_id")
    if not unique:
        pop = pop.distinct()
    months = month_range(first, last)[1:]
    now = pop.where(F.col("period").isin(months)).withColumn("_now", F.lit(True))
    before = (pop.select(shift_period("period", 1).alias("period"), "employee_id")
              .where(F.col("period").isin(months)).withColumn("_before", F.lit(True)))
    both = now.join(before, ["period", "employee_id"], "full_outer")
    change = (F.when(F.col("_now").isNull(), "left")
              .when(F.col("_before").isNull(), "joined"))
    return both.select("period", "employee_id", change.alias("change")) \
        .where(F.col("change").isNotNull())


def month_over_month(rows: DataFrame, value: str = "ctc", name: str = "change") -> DataFrame:
    """Per period and employee, ``value`` against the employee's value a month earlier.

    ``rows`` holds one row per (period, employee_id).
    """
    cur = rows.select("period", "employee_id", F.col(value).alias(value))
    prev = rows.select(shift_period("period", 1).alias("period"), "employee_id",
                       F.col(value).alias(f"prev_{value}"))
    out = cur.join(prev, ["period", "employee_id"], "left")
    return out.withColumn(name, F.col(value) - F.col(f"prev_{value}"))


def upload_index(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per upload of each feed: feed, period, uploaded_at and its row count."""
    parts = [df.groupBy("period", "uploaded_at").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "period", "uploaded_at", "rows")


def upload_timeliness(uploads: DataFrame) -> DataFrame:
    """Days from the end of the period to each upload, and its sequence in the period.

    ``days_late`` is the whole number of days (rounded down) from the first instant of the
    month after the period to the upload; ``sequence`` above 1 marks a correction. The
    window runs over the upload index, a handful of rows per period.
    """
    due = period_start(shift_period("period", 1))
    micros = F.unix_micros("uploaded_at") - F.unix_micros(due)
    seq = Window.partitionBy("feed", "period").orderBy("uploaded_at")
    return uploads.select(
        "feed", "period", "uploaded_at", "rows",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"),
        F.row_number().over(seq).cast("int").alias("sequence"))


def readiness(uploads: DataFrame, feeds: Sequence[str], required: Sequence[str],
              labels: Mapping[str, str]) -> DataFrame:
    """Per period: a ``has_<label>`` flag per feed, ``ready`` when every required feed is
    present, and the number of uploads over all feeds."""
    flags = [F.max(F.col("feed") == f).alias(f"has_{labels[f]}") for f in feeds]
    per = uploads.groupBy("period").agg(*flags, F.count(F.lit(1)).alias("uploads"))
    per = per.fillna(False, subset=[f"has_{labels[f]}" for f in feeds])
    ready = F.lit(True)
    for f in required:
        ready = ready & F.col(f"has_{labels[f]}")
    return per.select("period", *[f"has_{labels[f]}" for f in feeds],
                      ready.alias("ready"), F.col("uploads").cast("bigint"))


def changed_periods(uploads: DataFrame, since: Column) -> DataFrame:
    """Periods with an upload after ``since`` and the sorted names of the feeds changed."""
    return (uploads.where(F.col("uploaded_at") > since)
            .groupBy("period").agg(F.array_sort(F.collect_set("feed")).alias("changed_feeds")))


def last_two_uploads(feed: DataFrame) -> DataFrame:
    """The rows of each period's newest upload (``upload`` 1) and of the one before it (2).

    Periods with a single upload are left out. All rows count, so an upload without a single
    employee number is an upload too.
    """
    uploads = feed.groupBy("period", "uploaded_at").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    place = F.row_number().over(Window.partitionBy("period").orderBy(F.desc("uploaded_at")))
    ranked = (uploads.withColumn("upload", place)
              .withColumn("_uploads", F.count(F.lit(1)).over(Window.partitionBy("period")))
              .where("upload <= 2 and _uploads > 1").drop("_uploads"))
    # Two rows per period.
    return feed.join(F.broadcast(ranked), ["period", "uploaded_at"])


def restatement_diff(tagged: DataFrame, key: str = "employee_id", value: str = "ctc") -> DataFrame:
    """What the newest upload of each period changed against the upload before it.

    ``tagged`` holds rows of ``last_two_uploads``, one per (period, upload, key). Change is
    'added', 'removed' or 'changed' (``value`` differs, null-safely).
    """
    new = tagged.where("upload = 1").select("period", key, F.col(value).alias(f"new_{value}"),
                                        F.lit(True).alias("_in_new"))
    old = tagged.where("upload = 2").select("period", key, F.col(value).alias(f"old_{value}"),
                                        F.lit(True).alias("_in_old"))
    both = new.join(old, ["period", key], "full_outer")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col(f"old_{value}").eqNullSafe(F.col(f"new_{value}")), "changed"))
    return both.select("period", key, change.alias("change"), f"old_{value}", f"new_{value}") \
        .where(F.col("change").isNotNull())


# ---------------------------------------------------------------- type-2 history
VERSION_COLUMNS = ("grade", "bu_code", "country")


def _values_equal(cols: Sequence[str], a: str, b: str) -> Column:
    eq = F.lit(True)
    for c in cols:
        eq = eq & F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return eq


def attribute_versions(months: DataFrame, columns: Sequence[str] = VERSION_COLUMNS,
                       current: DataFrame | None = None) -> DataFrame:
    """Type-2 history of monthly attributes.

    ``months`` holds one row per (employee_id, period) with ``columns``. A version is a maximal
    run of consecutive months with equal values (null-safe); an absent month or a change starts
    a new one. ``current`` holds employees' newest versions from before these months, which go on
    or end here.
    """
    runs = months.select("employee_id", F.col("period").alias("valid_from"),
                         F.col("period").alias("valid_to"), *columns)
    if current is not None:
        runs = runs.unionByName(current.select(*runs.columns))
    w = Window.partitionBy("employee_id").orderBy("valid_from")
    prev = {f"_p_{c}": F.lag(c).over(w) for c in ("valid_to", *columns)}
    runs = runs.withColumns(prev)
    continues = ((shift_period("_p_valid_to", 1) == F.col("valid_from"))
                 & _values_equal(columns, "", "_p_"))
    runs = runs.withColumn("_start", F.when(continues, 0).otherwise(1))
    runs = runs.withColumn("_version", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("employee_id", "_version").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        *[F.first(c).alias(c) for c in columns])
    latest = Window.partitionBy("employee_id")
    versions = versions.withColumn(
        "is_current", F.col("valid_to") == F.max("valid_to").over(latest)).drop("_version")
    return versions.select("employee_id", "valid_from", "valid_to", *columns, "is_current")


def latest_attributes(months: DataFrame) -> DataFrame:
    """One row per employee from their latest month, which becomes ``last_period``."""
    values = [c for c in months.columns if c not in ("employee_id", "period")]
    latest = F.max_by(F.struct(F.col("period").alias("last_period"), *values), "period").alias("_r")
    return months.groupBy("employee_id").agg(latest).select("employee_id", "_r.*")
