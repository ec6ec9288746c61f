"""Structured Streaming jobs that apply salary uploads as they arrive.

Uploads land as Parquet files in a folder. Each micro-batch may hold any mix of uploads, in
any arrival order, late corrections and single files of an upload included. Its rows are added
to an upload table under the batch's number, so a batch that runs again after a stop replaces
its own rows only. The current rows are those of each period's newest upload: with the
checkpointed offsets, none is lost or repeated.

The live headcount job recomputes the figures of every period in a batch from the current
rows, so a correction retracts the replaced upload's contribution by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payfold.schemas import FEED_SCHEMAS
from payfold.session import work_dir
from payfold.sources.store import write_partitioned
from payfold.sources.upload_log import newest_uploads, store_uploads


def apply_upload_batch(batch: DataFrame, batch_id: int, path: str) -> list[str]:
    """Store one batch of upload rows and return its periods (a few values)."""
    periods = sorted(r.period for r in batch.select("period").distinct().collect() if r.period)
    if periods:
        store_uploads(batch, path, f"batch-{batch_id}")
    return periods


def current_salary_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of each period's newest salary upload in the table at ``path``."""
    return newest_uploads(spark, path, FEED_SCHEMAS["salary_feed"])


def start_upload_resolution(spark: SparkSession, source: str, current_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            on_periods=None, every: str | None = None) -> StreamingQuery:
    """Stream salary uploads from ``source`` (a folder or glob of Parquet files) into the
    upload table at ``current_path``, which ``current_salary_rows`` reads.

    By default the stream processes what has arrived and stops (a scheduled run); with
    ``every`` (such as ``"5 minutes"``) it keeps running and polls at that interval.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS["salary_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        periods = apply_upload_batch(batch, batch_id, current_path)
        if on_periods is not None and periods:
            on_periods(batch.sparkSession, periods)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def headcount(current: DataFrame) -> DataFrame:
    """Rows, distinct employees, total cost and upload instant per period."""
    return current.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("employee_id").alias("employees"),
        F.coalesce(F.sum("ctc"), F.lit(0)).cast("decimal(38,4)").alias("sum_ctc"),
        F.max("uploaded_at").alias("as_of"))


def start_live_headcount(spark: SparkSession, source: str, current_path: str,
                         headcount_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         every: str | None = None) -> StreamingQuery:
    """Maintain current rows and the per-period headcount table together."""
    def refresh(session: SparkSession, periods: list[str]) -> None:
        rows = current_salary_rows(session, current_path).where(F.col("period").isin(periods))
        write_partitioned(headcount(rows), headcount_path)

    return start_upload_resolution(spark, source, current_path, checkpoint,
                                   max_files_per_trigger, refresh, every)


def _salary_glob(root: str) -> str:
    # The glob makes the single-file table a valid streaming source path.
    return f"{root.rstrip('/')}/salary_feed.parque[t]"


def stream_upload_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload stream over the salary table until caught up; return current rows."""
    base = work_dir(spark, "salary_stream")
    q = start_upload_resolution(spark, _salary_glob(root), f"{base}/current",
                                f"{base}/checkpoint")
    q.awaitTermination()
    return current_salary_rows(spark, f"{base}/current").select("period", "row_seq", "uploaded_at")


def stream_headcount_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Run the live headcount stream over the salary table; return the headcount table."""
    base = work_dir(spark, "salary_headcount")
    q = start_live_headcount(spark, _salary_glob(root), f"{base}/current", f"{base}/headcount",
                             f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/headcount") \
        .select("period", "rows", "employees", "sum_ctc", "as_of")
