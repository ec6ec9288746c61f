"""Intermediate results as tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from payfold.session import work_dir

_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove all tables that ``stored`` writes within the block when it ends.

    Rows that are needed later must be stored with ``keep``.
    """
    made: list[str] = []
    before = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, keep: bool = False) -> DataFrame:
    """The same rows, written as Parquet and read back.

    The lineage ends at the files, as with a checkpoint. Unlike a checkpoint, whose size stays the
    estimate made for its plan, files have a known size. That matters where results feed later
    joins many times over: estimates multiply with each join until they fill the memory of the
    process that plans. With ``keep`` the table outlives a block of ``scratch_tables``.
    """
    path, made = work_dir(rows.sparkSession, "rows"), _scratch.get()
    if made is not None and not keep:
        made.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
