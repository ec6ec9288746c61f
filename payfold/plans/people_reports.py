"""Reports about people rather than amounts: lost identities, the pay of women and men, and what
became of every uploaded pay row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payfold.operators.identity import known_people, recover_ids
from payfold.operators.populations import KEY, pay_rows, retainer_ids, source_rank
from payfold.operators.ranking import exact_median
from payfold.plans.inputs import load_inputs
from payfold.plans.summary import consolidated
from payfold.schemas import PAY_FEEDS
from payfold.sources.tables import FeedSet


def recovered_ids(spark: SparkSession, root: str) -> DataFrame:
    """Current pay rows without an employee number, with the one that their name leads to.

    Names are looked up among all pay rows ever uploaded. A name that two people share recovers
    nothing; ``candidates`` says how many there are.
    """
    fs = FeedSet(spark, root)
    fs.resolve(PAY_FEEDS)

    def rows(name: str, feed: DataFrame) -> DataFrame:
        own = retainer_ids(feed) if name == "retainer_feed" else feed
        return own.select(F.lit(name).alias("feed"), "row_seq", "period", "name", "employee_id")

    every = reduce(DataFrame.union, [rows(n, fs.raw(n)) for n in PAY_FEEDS])
    lacking = reduce(DataFrame.union, [rows(n, fs.current(n)) for n in PAY_FEEDS]).where("employee_id is null")
    return recover_ids(lacking, known_people(every)).select("feed", "row_seq", "period", "candidates", "employee_id")


def gender_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    """Women's US-dollar pay in relation to men's, per period and country.

    ``mean_ratio`` and ``median_ratio`` compare all of them. ``like_for_like_ratio`` compares the means
    within each grade that has both, weighted by its number of women. Employees without a number,
    a positive cost or a gender of F or M are left out; employees without a country form a group.
    """
    pay = consolidated(load_inputs(spark, root)).where(
        "employee_id is not null and ctc_usd > 0 and gender in ('F', 'M')").select(
        "period", "country", "grade", "gender", "ctc_usd")
    total = lambda g, c: F.sum(F.when(F.col("gender") == g, c))
    grades = pay.groupBy("period", "country", "grade").agg(
        F.count_if(F.col("gender") == "F").alias("w"), F.count_if(F.col("gender") == "M").alias("m"),
        total("F", F.col("ctc_usd")).cast("double").alias("w_usd"),
        total("M", F.col("ctc_usd")).cast("double").alias("m_usd"))
    comparable = F.expr("grade is not null and w > 0 and m > 0")
    ratio = F.expr("(w_usd / w) / (m_usd / m)")
    groups = grades.groupBy("period", "country").agg(
        F.sum("w").alias("women"), F.sum("m").alias("men"), F.sum("w_usd").alias("w_usd"), F.sum("m_usd").alias("m_usd"),
        (F.sum(F.when(comparable, ratio * F.col("w"))) / F.sum(F.when(comparable, F.col("w")))).alias("like_for_like_ratio"))
    medians = exact_median(pay, ["period", "country", "gender"], "ctc_usd").groupBy(
        F.col("period").alias("_period"), F.col("country").alias("_country")).agg(
        total("F", F.col("median")).alias("_w"), total("M", F.col("median")).alias("_m"))
    return (groups.join(medians, F.expr("period = _period and country <=> _country"))
            .select("period", "country", "women", "men",
                    F.expr("if(women > 0 and men > 0, (w_usd / women) / (m_usd / men), null)").alias("mean_ratio"),
                    (F.col("_w") / F.col("_m")).alias("median_ratio"), "like_for_like_ratio"))


def pay_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of the pay rows of every upload, per period and source.

    ``replaced`` by a correction, ``repeated`` for an employee whose winning row has the same source,
    ``outranked`` by another source, or ``kept``. Rows are counted per employee and source first, so
    the many rows without an employee number are one small group.
    """
    fs = FeedSet(spark, root)
    fs.resolve(PAY_FEEDS)
    uploaded = pay_rows({n: fs.raw(n) for n in PAY_FEEDS}).groupBy("period", "source").agg(
        F.count(F.lit(1)).alias("uploaded"))
    current = pay_rows({n: fs.current(n) for n in PAY_FEEDS}).groupBy(*KEY, "source").agg(F.count(F.lit(1)).alias("n"))
    won = source_rank() == F.max(source_rank()).over(Window.partitionBy(*KEY))
    fates = current.withColumn("won", won).groupBy("period", "source").agg(
        F.sum("n").alias("current"), F.count_if("won").alias("kept"),
        F.sum(F.when(F.col("won"), F.col("n") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(~F.col("won"), F.col("n")).otherwise(0)).alias("outranked"))
    # One row per period and source from here on.
    return uploaded.join(fates, ["period", "source"], "left").fillna(0).select(
        "period", "source", "uploaded", (F.col("uploaded") - F.col("current")).alias("replaced"), "repeated",
        "outranked", "kept")
