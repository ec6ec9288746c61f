"""Jobs that apply one column function to every row of a feed (all uploads unless noted).

They exist so each parsing rule and pay formula can be run, checked and audited over the
real tables on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.functions import (annualize_fee, fee_frequency, host_pay, normalize_id,
                               overseas_pay, parse_decimal_text, parse_strict_id,
                               salaried_pay, serial_to_date)
from payfold.sources.tables import read_table


def annual_fees(spark: SparkSession, root: str) -> DataFrame:
    """Each retainer row's normalised frequency and annualised fee."""
    r = read_table(spark, root, "retainer_feed")
    return r.select("row_seq", fee_frequency("fee_frequency").alias("frequency"),
                    annualize_fee("fee", "fee_frequency").alias("ctc"))


def strict_ids(spark: SparkSession, root: str) -> DataFrame:
    """Retainer IDs read strictly as numbers, as the required feeds read theirs."""
    r = read_table(spark, root, "retainer_feed")
    return r.select("row_seq", parse_strict_id("raw_id").alias("employee_id"))


def normalized_ids(spark: SparkSession, root: str) -> DataFrame:
    """Retainer IDs with the digits of text IDs kept."""
    r = read_table(spark, root, "retainer_feed")
    return r.select("row_seq", normalize_id("raw_id").alias("employee_id"))


def fee_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Typed retainer fees read as exact numbers, unparsable text null."""
    r = read_table(spark, root, "retainer_feed")
    return r.select("row_seq", parse_decimal_text("fee").alias("fee_amount"))


def salaried_components(spark: SparkSession, root: str) -> DataFrame:
    """Fixed pay, retirals, variable pay, retention bonus and total of salary rows."""
    s = read_table(spark, root, "salary_feed")
    pay = salaried_pay()
    return s.select("row_seq", *[pay[k].alias(k) for k in
                                 ("fixed_pay", "retirals", "variable_pay", "retention_bonus",
                                  "total_pay")])


def host_components(spark: SparkSession, root: str) -> DataFrame:
    """Fixed and total pay of host-country rows."""
    h = read_table(spark, root, "host_feed")
    pay = host_pay()
    return h.select("row_seq", pay["fixed_pay"].alias("fixed_pay"),
                    pay["total_pay"].alias("total_pay"))


def overseas_components(spark: SparkSession, root: str) -> DataFrame:
    """Fixed and total pay of overseas rows."""
    o = read_table(spark, root, "overseas_feed")
    return o.select("row_seq", F.col("fixed_pay"), overseas_pay().alias("total_pay"))


def promotion_dates(spark: SparkSession, root: str) -> DataFrame:
    """Promotion day serials as calendar dates."""
    p = read_table(spark, root, "promotions")
    return p.select("row_seq", serial_to_date("promotion_serial").alias("promotion_date"))
