"""The exchange-rate file.

The file is tab-separated text, one rate per line: field 0 is the source currency, field 2
the target currency and field 5 the rate; other fields are not read. Lines are stripped of
white space at both ends before splitting. A line counts when it has at least six fields,
its target is exactly ``USD`` and its rate is a finite decimal number. When a currency is
restated, the valid line nearest the end of the file wins. USD has no implicit rate of 1.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from payfold.functions.numbers import parse_decimal_text
from payfold.functions.text import strip_ws
from payfold.schemas import LOOKUP_SCHEMAS

RATE_SCHEMA = "currency string, rate decimal(19,10)"


def parse_rate_lines(lines: DataFrame, target: str = "USD") -> DataFrame:
    """``(line_no, line)`` rows to one ``(currency, rate)`` row per source currency."""
    fields = F.split(strip_ws("line"), "\t")
    parsed = lines.select(
        "line_no",
        F.get(fields, 0).alias("currency"),
        F.get(fields, 2).alias("target"),
        parse_decimal_text(F.get(fields, 5), 19, 10).alias("rate"),
        F.size(fields).alias("n_fields"),
    )
    valid = parsed.where((F.col("n_fields") >= 6) & (F.col("target") == target)
                         & F.col("rate").isNotNull())
    return (valid.groupBy("currency")
            .agg(F.max_by("rate", "line_no").alias("rate"))
            .select("currency", F.col("rate").cast("decimal(19,10)").alias("rate")))


def read_rate_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rate lines from a Parquet table of ``(line_no, line)`` rows."""
    return spark.read.schema(LOOKUP_SCHEMAS["fx_lines"]).parquet(path)


def read_rate_text(spark: SparkSession, path: str) -> DataFrame:
    """Rate lines from the raw text file, numbered in file order."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", r"\r?\n")).alias("line_no", "line")) \
        .select(F.col("line_no").cast("bigint"), "line")


def read_fx_rates(spark: SparkSession, path: str, target: str = "USD",
                  text: bool = False) -> DataFrame:
    """Parse the rate file at ``path``; a missing file gives no rates and a warning."""
    try:
        lines = read_rate_text(spark, path) if text else read_rate_lines(spark, path)
        lines.schema  # resolve the path now, so a missing file is caught here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        warnings.warn(f"rate file not found: {path}; no currency will be converted",
                      stacklevel=2)
        return spark.createDataFrame([], RATE_SCHEMA)
    return parse_rate_lines(lines, target)
