"""Joins that enrich employee records: roster attributes, US-dollar cost, increments,
promotions and grade levels.

Every merge of the pay pipeline is a left outer equi-join, and missing IDs match each other
(through the ``_ek`` key). Lookup tables read from small files (rates, grade levels) are
broadcast by the planner, which checks their size estimate against the broadcast threshold
and falls back to a shuffle join beyond it (adaptive execution re-checks the real size);
employee-level tables are joined on ``(period, _ek)``, the partitioning their dedup window
already produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfold.functions import employee_key, serial_to_date
from payfold.functions.ids import NULL_ID_KEY
from payfold.operators.populations import KEY, first_rows, last_rows
from payfold.operators.ranking import top_row
from payfold.schemas import COPIES, MOST_COPIES, ROSTER_ATTRIBUTES


# Parts into which the rows without an employee number are dealt where they are paired.
NULL_ID_PARTS = 32


def _keyed(df: DataFrame) -> DataFrame:
    return df if "_ek" in df.columns else df.withColumn("_ek", employee_key())


def attach_roster_attributes(df: DataFrame, roster_first: DataFrame,
                             attributes: Sequence[str] = ROSTER_ATTRIBUTES) -> DataFrame:
    """Fill attributes from the employee's roster row of the same period.

    A record's own non-null value wins; otherwise the roster's value is used. Records
    without a roster row keep their own values. Values are copied as stored.
    """
    df = _keyed(df)
    r = _keyed(roster_first).select(*KEY, *[F.col(a).alias(f"_r_{a}") for a in attributes])
    joined = df.join(r, KEY, "left")
    fills = {a: (F.coalesce(F.col(a), F.col(f"_r_{a}")) if a in df.columns
                 else F.col(f"_r_{a}")) for a in attributes}
    return joined.withColumns(fills).drop(*[f"_r_{a}" for a in attributes])


def enrich_from_roster(df: DataFrame, roster_current: DataFrame,
                       attributes: Sequence[str] = ROSTER_ATTRIBUTES) -> DataFrame:
    """Fill attributes from the first roster row per employee and period."""
    return attach_roster_attributes(df, first_rows(roster_current), attributes)


def convert_currency(df: DataFrame, rates: DataFrame, amount: str = "ctc",
                     currency: str = "currency") -> DataFrame:
    """Add ``fx_rate`` and ``ctc_usd`` = amount x rate, matched on the exact currency text.

    When the amount is null or the currency has no rate, both are null. Product of a
    ``decimal(18,4)`` amount and a ``decimal(19,10)`` rate is an exact ``decimal(38,14)``.
    """
    r = rates.select(F.col("currency").alias("_fx_currency"), F.col("rate").alias("_fx_rate"))
    joined = df.join(r, F.col(currency) == F.col("_fx_currency"), "left")
    ok = F.col(amount).isNotNull() & F.col("_fx_rate").isNotNull()
    return joined.withColumns({
        "fx_rate": F.when(ok, F.col("_fx_rate")).cast("decimal(19,10)"),
        "ctc_usd": F.when(ok, F.col(amount) * F.col("_fx_rate")).cast("decimal(38,14)"),
    }).drop("_fx_currency", "_fx_rate")


def latest_increment(increments_current: DataFrame) -> DataFrame:
    """Per period and employee, the row with the greatest year (null years last, ties to
    the first row). Years after the period still count; a null strata stays null."""
    inc = _keyed(increments_current)
    return top_row(inc, KEY, [F.desc_nulls_last("year"), F.asc("row_seq")]) \
        .select("period", "employee_id", "_ek", "year", "increment_strata")


def attach_increment(df: DataFrame, latest: DataFrame) -> DataFrame:
    """Add the increment strata of ``latest_increment`` for the same period and employee."""
    inc = latest.select(*KEY, "increment_strata")
    return _keyed(df).join(inc, KEY, "left")


def with_promotion_date(promotions: DataFrame) -> DataFrame:
    return promotions.withColumn("promotion_date", serial_to_date("promotion_serial"))


def _part(*row: str) -> Column:
    """Part of the rows without an employee number to which a row belongs; others have part 0."""
    return F.when(F.col("_ek") == NULL_ID_KEY, F.pmod(F.xxhash64(*row), F.lit(NULL_ID_PARTS))).otherwise(0).cast("int")


def _every_part(condition: Column) -> Column:
    """Repeats a row for every part where ``condition`` holds; the others are for part 0."""
    parts = F.sequence(F.lit(0), F.lit(NULL_ID_PARTS - 1))
    return F.explode(F.when(condition, parts).otherwise(F.array(F.lit(0))))


def fill_promotion_grade(promotions_current: DataFrame, salary_current: DataFrame) -> DataFrame:
    """Pair each promotion with every salary row of the same period and employee.

    A promotion grade that is null or exactly empty takes the paired salary row's grade.
    The salary feed is used raw: not roster-filled and not deduplicated, so p promotions
    and s salary rows give p x s pairs; an unpaired promotion stays once. Rows without an
    employee number count as one employee, whose pairs are many: its promotions are dealt
    into parts, which different tasks pair with a copy of its salary rows.
    """
    p = _keyed(with_promotion_date(promotions_current)).withColumn("_part", _part("row_seq"))
    s = _keyed(salary_current).select(*KEY, F.col("row_seq").alias("salary_row_seq"),
                                      F.col("grade").alias("_salary_grade"),
                                      _every_part(F.col("_ek") == NULL_ID_KEY).alias("_part"))
    paired = p.join(s, [*KEY, "_part"], "left").drop("_part")
    blank = F.col("promotion_grade").isNull() | (F.col("promotion_grade") == "")
    return paired.withColumn(
        "promotion_grade",
        F.when(blank, F.col("_salary_grade")).otherwise(F.col("promotion_grade")),
    ).drop("_salary_grade")


def count_promotion_pairs(promotions_current: DataFrame, salary_current: DataFrame) -> DataFrame:
    """The pairs of ``fill_promotion_grade`` with equal grade and date given once, with their number.

    The pairs of the rows without an employee number grow with the product of both feeds, the
    grades and dates among them do not. ``copies`` counts a row's pairs; more than MOST_COPIES
    are divided among rows numbered by ``piece``.
    """
    p = (_keyed(with_promotion_date(promotions_current)).groupBy(*KEY, "promotion_grade", "promotion_date")
         .agg(F.count(F.lit(1)).alias("_promotions")))
    s = (_keyed(salary_current).groupBy(*KEY, F.col("grade").alias("_salary_grade"))
         .agg(F.count(F.lit(1)).alias("_salaries")))
    blank = F.col("promotion_grade").isNull() | (F.col("promotion_grade") == "")
    pairs = (p.join(s, KEY, "left")
             .withColumn("promotion_grade", F.when(blank, F.col("_salary_grade")).otherwise(F.col("promotion_grade")))
             .groupBy(*KEY, "promotion_grade", "promotion_date")
             .agg(F.sum(F.col("_promotions") * F.coalesce("_salaries", F.lit(1))).alias("_pairs")))
    return (pairs.withColumn("piece", F.explode(F.expr(f"sequence(0, (_pairs - 1) div {MOST_COPIES})")))
            .withColumn(COPIES, F.least(F.lit(MOST_COPIES), F.col("_pairs") - F.col("piece") * MOST_COPIES).cast("int"))
            .drop("_pairs"))


def attach_promotions(df: DataFrame, promotions: DataFrame,
                      columns: Sequence[str] = ("promotion_row_seq", "promotion_date"),
                      row: Sequence[str] = ("promotion_row_seq",)) -> DataFrame:
    """One output row per record and matching promotion row (same period and employee).

    A record without promotions is kept once with null promotion columns. The record that
    stands for all rows without an employee number may match very many promotions, so these
    are dealt into parts that different tasks attach; ``row`` names the columns that tell them apart.
    """
    p = _keyed(promotions)
    if "promotion_row_seq" in row and "promotion_row_seq" not in p.columns:
        p = p.withColumn("promotion_row_seq", F.col("row_seq"))
    p = p.withColumn("_part", _part(*row))
    # One row per period and part with such promotions.
    found = (p.where(F.col("_ek") == NULL_ID_KEY).groupBy("period").agg(F.collect_set("_part").alias("_parts")))
    parts = F.when((F.col("_ek") == NULL_ID_KEY) & F.col("_parts").isNotNull(), F.col("_parts"))
    records = (_keyed(df).join(F.broadcast(found), "period", "left")
               .withColumn("_part", F.explode(F.coalesce(parts, F.array(F.lit(0))))).drop("_parts"))
    return records.join(p.select(*KEY, "_part", *columns), [*KEY, "_part"], "left").drop("_part")


def latest_promotion(promotions_current: DataFrame, salary_current: DataFrame) -> DataFrame:
    """Each employee's newest promotion per period (null dates last, ties to the first
    promotion row), its blank grade filled from the employee's last salary row."""
    p = _keyed(with_promotion_date(promotions_current))
    newest = top_row(p, KEY, [F.desc_nulls_last("promotion_date"), F.asc("row_seq")])
    last_salary = last_rows(salary_current).select(*KEY, F.col("grade").alias("_sg"))
    blank = F.col("promotion_grade").isNull() | (F.col("promotion_grade") == "")
    return (newest.join(last_salary, KEY, "left")
            .select(*KEY, "employee_id", F.col("row_seq").alias("promotion_row_seq"),
                    "promotion_date",
                    F.when(blank, F.col("_sg")).otherwise(F.col("promotion_grade"))
                    .alias("promotion_grade")))


def attach_level(df: DataFrame, grade_levels: DataFrame, grade: str = "grade") -> DataFrame:
    """Map a grade to its level through the raw lookup.

    Grades match exactly as stored and a null grade matches a null lookup grade. A grade
    listed twice yields two rows; no match keeps the row once with a null level. Only the
    lookup's ``grade`` and ``level`` columns are read.
    """
    lk = grade_levels.select(F.col("grade").alias("_lk_grade"), F.col("level").alias("_lk_level"))
    return (df.join(lk, F.col(grade).eqNullSafe(F.col("_lk_grade")), "left")
            .withColumnRenamed("_lk_level", "level").drop("_lk_grade"))
