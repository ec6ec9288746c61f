"""Order-dependent operators: top row per key, row numbering and the exact median.

The feeds carry their file order in ``row_seq``, so every "first" or "last" row rule is a
ranking window over an explicit order. Spark plans ``row_number() = 1`` with a partial
window-group limit before the shuffle, so a key holding a large share of the rows (the
shared vacancy ID, the null-ID group) is cut to one row per input partition before it
moves.

Numbering rows within a group (positions, ranks for the median) cannot use a window over
the group: a period would then be numbered by a single task. ``number_within_groups``
sorts with range partitioning instead, so one group spreads over many tasks, and adds the
row counts of earlier partitions. Medians are found the same way among distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.session import ensure_checkpoint_dir


def top_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order``; nulls in ``keys`` form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                         name: str = "position", few_groups: bool = False) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``, without a per-group task.

    Rows are range-partitioned and sorted on (groups, order), so a large group spans many
    partitions. Each row takes its partition index and position inside the partition; the
    result is checkpointed so both stay fixed if a task reruns. The position in the group is
    then the number of the group's rows in earlier partitions plus the position inside the
    partition. The offsets table has one row per partition and group.

    Rows that tie in ``order`` are numbered by a hash of their columns, so a repeated task numbers
    its rows as before and many ties still spread over several tasks. ``few_groups`` declares that the groups are few by
    nature (periods, facets), so the offsets table is broadcast and the rows come out sorted by
    group (nulls last) and position; otherwise the planner chooses the join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order) + [F.xxhash64(*df.columns)]
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n_parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True))
    stats = tagged.groupBy("_part", *groups).agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    carried = ["_first", "_before"]
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in ["_part", *groups, *carried]])
    if few_groups:
        offsets = F.broadcast(offsets)
    cond = [tagged["_part"] == offsets["_o_part"]] + \
        [tagged[g].eqNullSafe(offsets[f"_o{g}"]) for g in groups]
    out = tagged.join(offsets, cond).withColumn(
        name, F.col("_o_before") + F.col("_row") - F.col("_o_first") + F.lit(1))
    return out.drop("_part", "_row", *[f"_o{c}" for c in ["_part", *groups, *carried]])


def value_counts_median(counts: DataFrame, groups: Sequence[str], value: str, times: str,
                        name: str = "median") -> DataFrame:
    """Exact median per group of values given once each with the number of ``times`` they occur.

    The values are range-partitioned on (groups, value). The occurrences in earlier partitions
    tell in which partition a group's middle lies, and only there are values added up in order.
    So no task handles more than one partition's values, however large the group is.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    n_parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (counts.where(F.col(value).isNotNull())
            .select(*groups, F.col(value).alias("_v"), F.col(times).alias("_t"))
            .repartitionByRange(n_parts, *groups, "_v").withColumn("_part", F.spark_partition_id()).checkpoint())
    whole = Window.partitionBy(*groups)
    # One row per partition and group.
    parts = (rows.groupBy("_part", *groups).agg(F.sum("_t").alias("_n"))
             .withColumn("_upto", F.sum("_n").over(whole.orderBy("_part")))
             .withColumn("_all", F.sum("_n").over(whole))
             .withColumn("_lo", F.floor((F.col("_all") + 1) / 2)).withColumn("_hi", F.floor(F.col("_all") / 2) + 1)
             .where("_upto >= _lo and _upto - _n < _hi"))
    parts = parts.select(*[F.col(c).alias(f"_o{c}") for c in ["_part", *groups, "_n", "_upto", "_lo", "_hi"]])
    cond = [rows["_part"] == parts["_o_part"]] + [rows[g].eqNullSafe(parts[f"_o{g}"]) for g in groups]
    placed = rows.join(parts, cond).withColumn("_end", F.col("_o_upto") - F.col("_o_n") + F.sum("_t").over(
        Window.partitionBy("_part", *groups).orderBy("_v")))
    # A value that covers both middle places stands for both.
    middle = placed.where("_end >= _o_lo and _end - _t < _o_hi")
    return middle.groupBy(*groups).agg(F.avg("_v").cast("double").alias(name))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of non-null ``value`` per group, as a double.

    With an even count it is the mean of the two middle values. Groups without a value are
    absent. Equal values are counted before anything is ranked.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_times"))
    return value_counts_median(counts, groups, value, "_times", name)
