"""A table that keeps uploads as they came and reads the newest one of each period.

Rows are stored by period, upload instant and part. Writing a part again replaces only that
part, so a job that is repeated after a stop changes nothing, the files of one upload may
arrive in several batches, and uploads may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.utils import AnalysisException

UPLOAD, PART = "upload_us", "part"


def store_uploads(rows: DataFrame, path: str, part: str = "whole") -> None:
    """Store ``rows`` (with ``period`` and ``uploaded_at``) as one part of their uploads."""
    (rows.withColumn(UPLOAD, F.unix_micros("uploaded_at")).withColumn(PART, F.lit(part))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", UPLOAD, PART).parquet(path))


def stored_uploads(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All stored rows with their upload and part, or None if nothing was stored yet."""
    whole = StructType([*schema, *StructType().add(UPLOAD, LongType()).add(PART, StringType())])
    try:
        return spark.read.schema(whole).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def newest_uploads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of each period's newest stored upload, all its parts together."""
    rows = stored_uploads(spark, path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    # One row per period, found from the folder names.
    newest = rows.groupBy("period").agg(F.max(UPLOAD).alias(UPLOAD))
    return rows.join(F.broadcast(newest), ["period", UPLOAD]).select(*schema.names)
