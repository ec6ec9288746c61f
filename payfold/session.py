"""Session helpers: a configured SparkSession and the shared folder for work tables.

Jobs that cut lineage or keep state (checkpoints, stored histories, streaming progress)
write under the folder the cluster names in ``spark.checkpoint.dir``. On a local master
with no such setting a private temporary folder is used; on a cluster the setting is
required, because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "payfold", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and
    splits skewed join partitions (one business unit or the shared vacancy ID can hold a
    large share of a period's rows). Time is UTC so upload instants compare as stored.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Push upload-index filters (one instant per period) to Parquet as exact values
        # rather than a min-max range, so row groups of older uploads are skipped.
        "spark.sql.parquet.pushdown.inFilterThreshold": "2000",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and work tables, set up on first use."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="payfold-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/payfold-work/{name}-{uuid.uuid4().hex[:12]}"
