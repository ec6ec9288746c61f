"""Small hand-built feed tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from payfold.schemas import FEED_SCHEMAS, LOOKUP_SCHEMAS

UPLOAD = dt.datetime(2025, 2, 3, 9, 0, 0)


def feed(spark: SparkSession, name: str, rows: list[dict], period: str = "2025-01",
         uploaded_at: dt.datetime = UPLOAD) -> DataFrame:
    """A feed table with its declared schema; unspecified columns are null.

    ``row_seq`` defaults to the row's position; amounts may be given as numbers.
    """
    schema = FEED_SCHEMAS[name]
    out = []
    for i, r in enumerate(rows, 1):
        base = {"row_seq": i, "period": period, "uploaded_at": uploaded_at}
        base.update(r)
        vals = []
        for f in schema.fields:
            v = base.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            if v is not None and f.dataType.typeName() == "double":
                v = float(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def lookup(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOOKUP_SCHEMAS[name])
