"""Exact deduplication of texts, with the largest groups of copies settled before the shuffle.

A text that makes up a large share of all rows would send that share to one task. A frequent-
items sketch (Misra-Gries counters, one set per task) names every digest that could be so
frequent; an exact count confirms them and finds the row that stays. These winners are few by
construction, at most ``1 / FREQUENT`` rows, and are broadcast: their other copies are settled
where they are read. The remaining digests are shuffled and have small groups only.

Every step is a DataFrame operation.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.session import ensure_checkpoint_dir

# Share of all rows from which a digest counts as frequent.
FREQUENT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as lowercase hex; null counts as empty.

    ``lower`` changes nothing but A-Z in a text of single-byte characters and is faster.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.sha2(F.when(F.octet_length(whole) == F.length(whole), F.lower(whole))
                  .otherwise(F.translate(whole, ascii_uppercase, ascii_lowercase)), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """``(digest, keep_id, group_size)`` of the frequent digests of ``(id, digest)`` rows."""
    least = max(2, FREQUENT * digests.count())
    candidates = (digests.stat.freqItems(["digest"], FREQUENT)
                  .select(F.explode("digest_freqItems").alias("digest")))
    return (digests.join(F.broadcast(candidates), "digest").groupBy("digest")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where(F.col("group_size") >= least).checkpoint())


def _digests(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(docs[id_col].alias("id"), text_digest(docs[text]).alias("digest")).checkpoint()


def _newest_first() -> Window:
    return Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """What becomes of every row: ``(id_col, keep_id, group_size, kept, text_sha256)``.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty one. Of
    each group the row with the largest id is kept (``keep_id``), a null id counting as the
    smallest. Of repeated rows with the same id one is kept. An empty table gives an empty
    result; other columns are not read.
    """
    digests = _digests(docs, id_col, text)
    winners = F.broadcast(frequent_winners(digests))
    known = digests.join(winners, "digest", "left")
    outdone = F.col("keep_id").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("keep_id")))
    settled = known.where(outdone).select("id", "keep_id", "group_size", F.lit(False).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    rest = known.where(~outdone).select(
        "id", F.max("id").over(group).alias("keep_id"),
        F.coalesce("group_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(_newest_first()) == 1).alias("kept"), "digest")
    return settled.union(rest).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                      F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that ``copy_groups`` keeps, with all columns of ``docs``.

    Only rows that may stay are shuffled with their text.
    """
    winners = frequent_winners(_digests(docs, id_col, text)).select("digest", "keep_id")
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"),
                       text_digest(docs[text]).alias("digest"))
    return (rows.join(F.broadcast(winners), "digest", "left")
            .where("keep_id is null or id = keep_id")
            .withColumn("place", F.row_number().over(_newest_first()))
            .where("place = 1").select("row.*"))
