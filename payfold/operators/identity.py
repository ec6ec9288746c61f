"""Employee numbers found through names, for pay rows that lack a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.functions import strip_ws


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` with the name compared, null when blank."""
    name = strip_ws("name")
    return rows.withColumn("_name", F.when(name != "", name))


def known_people(rows: DataFrame) -> DataFrame:
    """``(_name, candidates, _id)``: how many employee numbers a name has, and one of them.

    Numbers are made distinct before they are counted per name, and counted before the shuffle, so
    a name that very many people share is no large task.
    """
    pairs = _named(rows).where("_name is not null and employee_id is not null").select("_name", "employee_id").distinct()
    return pairs.groupBy("_name").agg(F.count(F.lit(1)).alias("candidates"), F.min("employee_id").alias("_id"))


def recover_ids(lacking: DataFrame, people: DataFrame) -> DataFrame:
    """``lacking`` with ``candidates`` and, when its name has just one number, ``employee_id``.

    There is one row per name in ``people``, so a frequent name only lengthens its own side of the
    join, which adaptive execution splits.
    """
    joined = _named(lacking.drop("employee_id")).join(people, "_name", "left")
    return joined.withColumns({
        "employee_id": F.when(F.col("candidates") == 1, F.col("_id")),
        "candidates": F.coalesce("candidates", F.lit(0)).cast("bigint")}).drop("_name", "_id")
