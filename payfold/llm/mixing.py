"""Mixing sources to target weights by weighted fair queueing.

Every document of a source waits in a random but repeatable order. Its virtual finish time is
the number of words of its source up to and including it, divided by the source's target. Read
in the order of these times, the sources advance in step with their targets, and stopping when
the word budget is used up leaves each near its target. A source whose target exceeds its size
goes through its documents again, up to ``most`` times.

Every step is a DataFrame operation. A source is cut into slices of its random order, so the
cumulative counts of a source that holds most of the rows spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.session import ensure_checkpoint_dir

SLICE_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _queue_rows(docs: DataFrame, id_col: str, text: str, source: str, *more: Column) -> DataFrame:
    """``source`` (never null), ``slice`` and ``turn`` place a row in its source's order."""
    turn = F.xxhash64(docs[id_col], F.lit("mix"))
    return docs.select(
        docs[id_col].alias("id"), word_count(docs[text]).alias("size"),
        F.coalesce(F.concat(F.lit("="), docs[source]), F.lit("")).alias("source"),
        F.shiftrightunsigned(turn, 64 - SLICE_BITS).cast("int").alias("slice"), turn.alias("turn"), *more)


def source_targets(slices: DataFrame, weights: Sequence[float], budget: float, most: int) -> DataFrame:
    """``(source, source_size, target)`` in words, one row per source.

    Sources by code point, the missing one last, take the weights in turn and share ``budget``
    times all words. A target stops at ``most`` times its source's size, and what it leaves is
    shared by weight among the others. In the order of size per weight, the sources that stop
    come first, so the share per weight of the rest follows from running sums.
    """
    sources = slices.groupBy("source").agg(F.sum("n").alias("source_size"))
    order = Window.orderBy(F.col("source") == "", "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    fill = Window.orderBy("room", "source")
    every = Window.partitionBy()
    level = (F.lit(budget) * F.sum("source_size").over(every)
             - F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             ) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most)))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every))
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _with_finish(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``done``: the source's words up to this row."""
    so_far = (Window.partitionBy("source", "slice").orderBy("turn", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(slices, ["source", "slice"])
            .withColumn("done", F.col("before") + F.sum("size").over(so_far)))


def _copies(rows: DataFrame, most: int) -> DataFrame:
    """A row for each time a document could be read, with its virtual finish time."""
    again = F.explode(F.array(*[F.lit(k) for k in range(most)]))
    return (rows.where("size > 0").withColumn("copy", again)
            .withColumn("finish", (F.col("copy") * F.col("source_size") + F.col("done")) / F.col("target")))


def _plan(docs, id_col, text, source, weights, budget, most):
    """The queue's rows without texts, its slices, and the finish time at which it ends."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _queue_rows(docs, id_col, text, source).checkpoint()
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sums.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
              .join(source_targets(sums, weights, budget, most), "source")).checkpoint()
    timed = _with_finish(rows, slices).checkpoint()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queue = (_copies(timed, most).select("finish", "size").repartitionByRange(parts, "finish")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    limit = F.lit(budget) * F.lit(rows.agg(F.sum("size")).first()[0] or 0)
    ahead = (queue.groupBy("part").agg(F.sum("size").alias("n"))
             .withColumn("n", F.coalesce(F.sum("n").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .where(F.col("n") <= limit).orderBy(F.desc("part")).first())
    if ahead is None:
        return timed, slices, 0.0
    last = queue.where(F.col("part") == ahead["part"]).withColumn(
        "read", F.lit(ahead["n"]) + F.sum("size").over(Window.partitionBy("part").orderBy("finish")))
    end = last.where(F.col("read") <= limit).agg(F.max("finish")).first()[0]
    if end is None:
        end = queue.where(F.col("part") < ahead["part"]).agg(F.max("finish")).first()[0]
    return timed, slices, end or 0.0


def mix_counts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
               weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: int = 2) -> DataFrame:
    """How much of each document the mixture reads.

    Returns ``(id_col, size, source_size, target, taken)``: words of the document, of its
    source, its source's target, and the words read, ``size`` times the number of readings
    (0 to ``most``). The order depends on the ids alone, so reruns agree. Documents without
    words or with a null text are never read; null sources form one source; repeated rows
    count as so many documents; an empty table gives an empty result.
    """
    timed, _, end = _plan(docs, id_col, text, source, weights, budget, most)
    times = sum(F.when((F.lit(k) * F.col("source_size") + F.col("done")) / F.col("target") <= end, 1)
                .otherwise(0) for k in range(most))
    return timed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                        F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).cast("long").alias("taken"))


def mixture(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
            weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: int = 2) -> DataFrame:
    """The documents of the mixture with all their columns, in the order of the queue.

    A document that ``mix_counts`` reads twice appears twice.
    """
    _, slices, end = _plan(docs, id_col, text, source, weights, budget, most)
    rows = _queue_rows(docs, id_col, text, source, F.struct("*").alias("row"))
    return (_copies(_with_finish(rows, slices), most).where(F.col("finish") <= end)
            .orderBy("finish", "turn").select("row.*"))
