"""Contiguous shards of nearly equal byte size.

Documents are sorted by id over many partitions. The byte totals of the partitions give each
its start in one global running sum, and the sum is cut at equal targets. A document belongs
to the shard in which its middle byte lies, so a shard misses its target by less than one
document, and no task ever sees more than its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.session import ensure_checkpoint_dir

ORDER = ["id", "text_crc32", "size"]


def _measured(docs: DataFrame, id_col: str, text: str) -> list[Column]:
    whole = F.coalesce(docs[text], F.lit(""))
    return [docs[id_col].alias("id"), F.crc32(whole.cast("binary")).alias("text_crc32"),
            (F.octet_length(whole) + 1).cast("long").alias("size")]


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Each document's shard: ``(id_col, size, text_crc32, shard, slot)``.

    ``size`` is the UTF-8 length of the text plus 1 (null: 1), ``slot`` counts from 0 within
    the shard. The order is by id, null ids first, then by checksum and size, so repeated rows
    lie next to each other and reruns agree. An empty table gives an empty result; a shard can
    stay empty if one document is larger than the target.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(*_measured(docs, id_col, text)).repartitionByRange(parts, *ORDER)
            .sortWithinPartitions(*ORDER).withColumn("part", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = {r["part"]: (r["bytes"] or 0, r["rows"] or 0) for r in
              rows.groupBy("part").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"))
              .select("part", F.sum("b").over(before).alias("bytes"),
                      F.sum("n").over(before).alias("rows")).collect()}
    total = rows.agg(F.sum("size")).first()[0] or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if not len(batch):
                continue
            at = at or starts[batch.column("part")[0].as_py()]
            size = batch.column("size").to_numpy()
            ends = at[0] + np.cumsum(size)
            shard = (2 * ends - size) * shards // (2 * total)
            row = at[1] + np.arange(len(batch))
            at = (int(ends[-1]), at[1] + len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(ORDER).columns, pa.array(shard.astype(np.int32)), pa.array(row)],
                [*ORDER, "shard", "row"])

    kind = docs.schema[id_col].dataType.simpleString()
    placed = rows.mapInArrow(place, f"id {kind}, text_crc32 bigint, size bigint, shard int, row bigint")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id",
                 text: str = "text") -> None:
    """Write the documents as Parquet, a folder ``shard=N`` for each shard.

    The shards are ranges of one order, so a row finds its shard by comparing itself with
    their first rows, without a join. Rows equal to the first row of a shard go there whole.
    """
    first = F.min(F.struct(F.col(id_col).alias("id"), "text_crc32", "size")).alias("first")
    bounds = assigned.groupBy("shard").agg(first).orderBy("shard").collect()
    key = F.struct(*_measured(docs, id_col, text))
    kind = docs.schema[id_col].dataType
    lower = [F.when(key >= F.struct(F.lit(b["first"]["id"]).cast(kind).alias("id"),
                                    F.lit(b["first"]["text_crc32"]).cast("long").alias("text_crc32"),
                                    F.lit(b["first"]["size"]).cast("long").alias("size")), b["shard"])
             for b in bounds]
    shard = F.greatest(*lower, F.lit(0), F.lit(0))
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)
