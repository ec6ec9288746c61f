"""The operators applied to whole tables: each function takes the session and their folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.llm import (alignment, bpe, exact_dedup, jaccard, main_text, mixing, order_sketch, personal_data,
                         quality, search, sharding, urls, warc)
from payfold.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by four-word shingles with a similarity of 0.85 or more."""
    return jaccard.similar_groups(_table(spark, root, "documents"), width=4, percent=85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sixteen contiguous shards of nearly equal size in bytes."""
    return sharding.assign_shards(_table(spark, root, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of others, ignoring the case of A-Z, and which ones stay."""
    return exact_dedup.copy_groups(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.span_report(_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mixture with source weights 5, 2 and 1 reads."""
    return mixing.mix_counts(_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    index = warc.write_archive(_table(spark, root, "pages"), work_dir(spark, "archive"))
    return warc.read_archive(spark, index).drop("url", "payload")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, by a classifier fitted on the labels."""
    docs = _table(spark, root, "documents")
    return quality.judge(docs, quality.train(docs, _table(spark, root, "labels")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by their URLs.

    A page's path ends in the number of the document it shows, whose labels tell whether it is
    good: of good quality and not toxic.
    """
    pages, labels = _table(spark, root, "pages"), _table(spark, root, "labels")
    number = F.regexp_extract(urls.url_parts(F.col("url"))[1], r"([0-9]{1,18})[^0-9/]*/?$", 1)
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    shown = pages.select("url", F.when(number != "", number.cast("long")).alias("doc_id"))
    labelled = shown.join(
        labels.where("quality is not null").select("doc_id", good.alias("good")), "doc_id")
    return urls.judge_urls(pages, labelled, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.round_trip_digests(_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    return alignment.alignment_report(_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return order_sketch.edit_report(_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match the text of each benchmark item."""
    return search.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
