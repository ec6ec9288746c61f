"""Order-insensitive comparison of Spark results with the results of SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("salary_feed", "roster", "host_feed", "overseas_feed", "retainer_feed", "promotions",
          "increments", "grade_levels", "fx_lines", "sheet_rows")


def canon(v):
    """A comparable form of one cell: numbers to 9 significant digits, lists to tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(canon(x) for x in r) for r in cur.fetchall())
    con.close()
    return cols, rows


def assert_same(df: DataFrame, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
