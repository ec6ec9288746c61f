"""Data-quality checks on the feeds: duplicates, gaps against the roster and the grade
lookup, unconvertible currencies and rows that cannot enter the summary cleanly.

Counts are two-level aggregations (per employee, then per period) rather than windows, so
an employee number repeated across a large share of a feed is combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MONEY_COLUMNS = ("ctc", "base_pay", "pf", "gratuity", "superannuation", "variable_pay",
                 "retention_bonus", "other_benefits")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def duplicate_ids(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Employee numbers occurring more than once in one period of a feed.

    ``feeds`` maps a feed name to its current rows with an ``employee_id``. ``rows`` counts
    every occurrence (byte-identical repeats too); ``distinct_rows`` the distinct
    ``row_seq`` among them.
    """
    parts = [df.where(F.col("employee_id").isNotNull())
             .groupBy("period", "employee_id")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("row_seq").alias("distinct_rows"))
             .where(F.col("rows") >= 2)
             .select(F.lit(name).alias("feed"), "period", "employee_id", "rows",
                     "distinct_rows")
             for name, df in feeds.items()]
    return _union(parts)


def known_currencies(rates: DataFrame) -> DataFrame:
    """Currencies with a rate (one row per currency; the planner broadcasts it when its
    size estimate is under the broadcast threshold)."""
    return rates.select(F.col("currency").alias("_rc")).distinct()


def with_rate_flag(df: DataFrame, known: DataFrame, currency: str = "currency") -> DataFrame:
    """Add ``_no_rate``: the currency is null or not among ``known_currencies``."""
    joined = df.join(known, F.col(currency) == F.col("_rc"), "left")
    return joined.withColumn("_no_rate", F.col("_rc").isNull()).drop("_rc")


def feed_quality(feeds: Mapping[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Per feed and period: rows, null IDs, null cost, unconvertible currencies, and rows
    whose non-null ID occurs more than once in the period.

    Each feed's rows need ``period``, ``employee_id``, ``currency`` and ``ctc``.
    """
    parts = []
    known = known_currencies(rates)
    for name, df in feeds.items():
        flagged = with_rate_flag(df, known)
        per_id = flagged.groupBy("period", "employee_id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("ctc").isNull()).alias("_null_ctc"),
            F.count_if(F.col("_no_rate")).alias("_no_rate"))
        parts.append(per_id.groupBy("period").agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("employee_id").isNull(), F.col("_n")).otherwise(0)).alias("null_id"),
            F.sum("_null_ctc").alias("null_ctc"),
            F.sum("_no_rate").alias("no_rate"),
            F.sum(F.when(F.col("employee_id").isNotNull() & (F.col("_n") > 1), F.col("_n"))
                  .otherwise(0)).alias("duplicate_id"),
        ).select(F.lit(name).alias("feed"), "period",
                 *[F.col(c).cast("bigint") for c in
                   ("rows", "null_id", "null_ctc", "no_rate", "duplicate_id")]))
    return _union(parts)


def roster_gaps(feeds: Mapping[str, DataFrame], roster: DataFrame) -> DataFrame:
    """Paid employees with no roster row in the same period, per feed, with their row
    count in the feed.

    The feeds and the roster are counted together in one aggregation, so a task holds one
    entry per employee instead of the sorted sides of a join for each feed.
    """
    key = ["period", "employee_id"]
    listed = _union([df.select(*key, F.lit(i).alias("_from")) for i, df in enumerate([roster, *feeds.values()])])
    counts = (listed.where(F.col("employee_id").isNotNull()).groupBy(*key)
              .agg(*[F.count_if(F.col("_from") == i).alias(f"_{i}") for i in range(len(feeds) + 1)])
              .where("_0 = 0"))
    per_feed = F.explode(F.array(*[F.struct(F.lit(name).alias("feed"), F.col(f"_{i}").alias("rows"))
                                   for i, name in enumerate(feeds, 1)]))
    return (counts.select(*key, per_feed.alias("_feed")).where("_feed.rows > 0")
            .select("_feed.feed", *key, "_feed.rows"))


def grade_level_gaps(employees: DataFrame, grade_levels: DataFrame) -> DataFrame:
    """Grades per period that the lookup cannot map: no lookup row ('unmapped') or only
    rows with a null level ('blank level'). ``employees`` counts rows of ``employees``."""
    lk = (grade_levels.where(F.col("grade").isNotNull()).groupBy("grade")
          .agg(F.max(F.col("level").isNotNull()).alias("_leveled")))
    per = employees.where(F.col("grade").isNotNull()).groupBy("period", "grade") \
        .agg(F.count(F.lit(1)).alias("employees"))
    joined = per.join(lk, "grade", "left").where(~F.coalesce(F.col("_leveled"), F.lit(False)))
    return joined.select("period", "grade", "employees",
                         F.when(F.col("_leveled").isNull(), "unmapped")
                         .otherwise("blank level").alias("reason"))


def missing_rates(feeds: Mapping[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Non-null currencies of the feeds without a rate, with row counts and feed names."""
    used = _union([df.where(F.col("currency").isNotNull())
                   .groupBy("currency").agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("feed", F.lit(name)) for name, df in feeds.items()])
    known = known_currencies(rates)
    return (used.join(known, F.col("currency") == F.col("_rc"), "left_anti")
            .groupBy("currency")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.array_sort(F.collect_set("feed")).alias("feeds")))


def quarantine_reasons(salary: DataFrame, rates: DataFrame,
                       amounts: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Salary rows with ``reasons`` (null_id, null_ctc, no_rate, negative_amount, in that
    order; empty when clean) and ``quarantined``."""
    flagged = with_rate_flag(salary, known_currencies(rates))
    negative = F.lit(False)
    for a in amounts:
        negative = negative | F.coalesce(F.col(a) < 0, F.lit(False))
    checks = F.array(F.when(F.col("employee_id").isNull(), F.lit("null_id")),
                     F.when(F.col("ctc").isNull(), F.lit("null_ctc")),
                     F.when(F.col("_no_rate"), F.lit("no_rate")),
                     F.when(negative, F.lit("negative_amount")))
    reasons = F.filter(checks, lambda x: x.isNotNull())
    return (flagged.withColumn("reasons", reasons).drop("_no_rate")
            .withColumn("quarantined", F.size("reasons") > 0))
