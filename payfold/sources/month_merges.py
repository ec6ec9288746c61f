"""Tables that grow by merging months into them.

Each merge stores what became of the newest months and of the rows that were still current, and
leaves all earlier rows alone. A merge is recorded with a digest of the uploads that it covers. Once
a month is corrected, or one that was missing arrives, the merges from that month on are no longer
valid; the next merge then starts from the last one before it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from payfold.sources.upload_log import UPLOAD, newest_uploads, stored_uploads

MERGE = "merge"


def covered_uploads(uploads: list[tuple[str, int]]) -> dict[str, str]:
    """For each period a digest of the uploads up to it; ``uploads`` is sorted by period."""
    digest, found = hashlib.sha256(), {}
    for period, upload in uploads:
        digest.update(f"{period} {upload}\n".encode())
        found[period] = digest.hexdigest()
    return found


def finished_merges(spark: SparkSession, path: str) -> dict[str, str]:
    """The merges recorded under ``path``, by the digest of what they cover."""
    try:
        return dict(map(tuple, spark.read.schema(f"covers string, {MERGE} string").parquet(f"{path}/merges").collect()))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise


def merge_months(spark: SparkSession, log: str, month: StructType, path: str, schema: StructType,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Bring the table at ``path`` up to date with the upload log at ``log`` and return it.

    ``merge`` takes the current rows so far (None at first) and the months after them. Its result has
    the columns of ``schema`` and ``is_current``; rows that are not current are final. If no month
    is new or corrected, nothing is written. A merge that was stopped leaves rows that nobody reads.
    """
    uploads = stored_uploads(spark, log, month)
    # One row per period, found from the folder names.
    newest = [] if uploads is None else sorted(map(tuple, uploads.groupBy("period").agg(F.max(UPLOAD)).collect()))
    whole = StructType([*schema]).add("is_current", "boolean")
    if not newest:
        return spark.createDataFrame([], whole)
    covered, done = covered_uploads(newest), finished_merges(spark, path)
    valid = {period: done[digest] for period, digest in covered.items() if digest in done}
    read = lambda: spark.read.schema(StructType([*whole]).add(MERGE, "string")).parquet(f"{path}/rows")
    last, base = newest[-1][0], max(valid, default=None)
    if base != last:
        months, current = newest_uploads(spark, log, month), None
        if base is not None:
            months = months.where(F.col("period") > base)
            current = read().where(F.col("is_current") & (F.col(MERGE) == valid[base])).select(*schema.names)
        valid[last] = f"{last}-{uuid.uuid4().hex[:12]}"
        (merge(current, months).select(*whole.names).withColumn(MERGE, F.lit(valid[last]))
         .write.mode("append").partitionBy(MERGE, "is_current").parquet(f"{path}/rows"))
        (spark.createDataFrame([(covered[last], valid[last])], f"covers string, {MERGE} string").coalesce(1)
         .write.mode("append").parquet(f"{path}/merges"))
    final = ~F.col("is_current") & F.col(MERGE).isin(*valid.values())
    return read().where(final | (F.col("is_current") & (F.col(MERGE) == valid[last]))).select(*whole.names)
