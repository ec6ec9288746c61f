"""Reading the monthly feeds and resolving uploads.

A period may be uploaded several times; the newest upload of a period replaces the older
ones whole.

How current rows are found at scale: the upload index (one row per month: its newest
``uploaded_at``) is an aggregate over two columns, tiny whatever the feed size. It becomes a
literal filter, so the feed scan prunes old uploads by Parquet statistics and no join or
shuffle is needed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from payfold.schemas import FEED_SCHEMAS, LOOKUP_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    schema = FEED_SCHEMAS.get(name) or LOOKUP_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _index_filter(latest: dict[str, int]) -> Column:
    """Literal predicate keeping rows whose upload is their period's newest.

    The ``IN`` parts are pushed to the Parquet scan; the map lookup makes the match exact
    when two periods share an upload instant. Built as one SQL expression, so it costs one
    call into the JVM however many periods there are.
    """
    periods = ", ".join(_sql_text(p) for p in latest)
    stamps = ", ".join(f"timestamp_micros({us})" for us in sorted(set(latest.values())))
    pairs = ", ".join(f"{_sql_text(p)}, timestamp_micros({us})" for p, us in latest.items())
    return F.expr(f"period IN ({periods}) AND uploaded_at IN ({stamps}) "
                  f"AND uploaded_at = try_element_at(map({pairs}), period)")


class FeedSet:
    """The feeds under one root folder, with their upload indexes resolved once.

    ``current(name)`` returns the rows of each period's newest upload. Indexes of several
    feeds are computed together in one small job. Only uploads later than ``after`` and not later
    than ``until`` count, if given.
    """

    def __init__(self, spark: SparkSession, root: str, after: dt.datetime | None = None,
                 until: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.after, self.until = after, until
        self._index: dict[str, dict[str, int]] = {}
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """All rows of ``name``; the DataFrame (and its file listing) is made once."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def has(self, name: str) -> bool:
        """Whether ``name`` exists under the root; a present table's DataFrame is kept."""
        if name in self._raw:
            return True
        try:
            self.raw(name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return False
            raise
        return True

    def resolve(self, names: Iterable[str]) -> None:
        """Compute the upload indexes of ``names`` that are not known yet, in one job.

        One scan reads just ``period`` and ``uploaded_at`` of all the feeds' files; rows are
        reduced per file and period first (the file is constant within a task), then mapped
        to their table by path and reduced again, so the result has one row per feed and
        period.
        """
        todo = [n for n in dict.fromkeys(names) if n not in self._index]
        if not todo:
            return
        paths = [table_path(self.root, n) for n in todo]
        stamps = self.spark.read.schema("period string, uploaded_at timestamp").parquet(*paths)
        if self.after is not None:
            stamps = stamps.where(F.col("uploaded_at") > F.lit(self.after))
        if self.until is not None:
            stamps = stamps.where(F.col("uploaded_at") <= F.lit(self.until))
        if len(todo) == 1:
            index = stamps.groupBy("period").agg(
                F.lit(todo[0]).alias("feed"), F.unix_micros(F.max("uploaded_at")).alias("us"))
        else:
            per_file = stamps.groupBy(F.col("_metadata.file_path").alias("file"), "period") \
                .agg(F.max("uploaded_at").alias("uploaded_at"))
            names_re = "|".join(re.escape(n) for n in todo)
            table = F.regexp_extract("file", f"^.*/({names_re})\\.parquet(/|$)", 1)
            index = per_file.groupBy(table.alias("feed"), "period") \
                .agg(F.unix_micros(F.max("uploaded_at")).alias("us"))
        rows = index.collect()  # one row per feed and month
        found: dict[str, dict[str, int]] = {n: {} for n in todo}
        for r in rows:
            if r.period is not None and r.feed in found:
                found[r.feed][r.period] = r.us
        self._index.update(found)

    def current(self, name: str) -> DataFrame:
        """Rows of ``name`` that belong to their period's newest upload."""
        self.resolve([name])
        latest = self._index[name]
        df = self.raw(name)
        if not latest:
            return df.where(F.lit(False))
        return df.where(_index_filter(latest))

    def latest(self, name: str) -> dict[str, int]:
        """Newest upload instant (epoch microseconds) per period of ``name``."""
        self.resolve([name])
        return dict(self._index[name])
