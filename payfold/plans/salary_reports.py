"""Reports over the salaried summary: current salary rows with pay and US-dollar cost.

The salaried summary keeps every current salary row (repeats included), adds the salaried
pay formulas (missing components as zero), the business-unit label and the US-dollar cost
at the rate for the currency exactly as stored. The report operators are the same ones the
full summary uses; only the input differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.functions import bu_label, format_amount, salaried_pay, shift_period
from payfold.operators.analytics import (approx_median, approx_quantiles,
                                         avg_ctc_by_country, avg_usd_by_currency,
                                         component_totals, filter_columns, filter_facets,
                                         group_rollup, kpi_report, sort_summary, usd_cost_by_bu,
                                         usd_kpis, usd_median)
from payfold.operators.enrich import convert_currency
from payfold.plans.inputs import load_rates
from payfold.schemas import REPORT_MONTHS
from payfold.sources.tables import FeedSet


def salaried_summary(salary_current: DataFrame, rates: DataFrame) -> DataFrame:
    """Summary-shaped rows of the salaried population, one per current salary row."""
    pay = salaried_pay()
    df = salary_current.select(
        "row_seq", "period", "employee_id", "gender", "grade", "company_code", "job_family",
        "country", "bu_code", "bu_name", "currency", "ctc", "other_benefits",
        F.lit("Active").alias("source"), *[c.alias(n) for n, c in pay.items()],
        bu_label("bu_code", "bu_name").alias("bu_label"))
    return convert_currency(df, rates)


def salaried_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The salaried summary of every period under ``root``."""
    return salaried_summary(FeedSet(spark, root).current("salary_feed"), load_rates(spark, root))


def usd_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum, maximum and sum of US-dollar cost per period."""
    return usd_kpis(salaried_summary_job(spark, root))


def usd_median_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact median US-dollar cost per period."""
    return usd_median(salaried_summary_job(spark, root))


def kpi_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per period with no facet or experience filter."""
    return kpi_report(salaried_summary_job(spark, root))


def component_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact local fixed and total pay per period and currency."""
    return component_totals(salaried_summary_job(spark, root), ("period", "currency"))


def avg_ctc_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean local cost per country (as stored) and period."""
    return avg_ctc_by_country(salaried_summary_job(spark, root))


def avg_usd_by_currency_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean US-dollar cost per pay currency and period, rateless currencies kept."""
    return avg_usd_by_currency(salaried_summary_job(spark, root))


def usd_cost_by_bu_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, total and mean US-dollar cost per business-unit label and period."""
    return usd_cost_by_bu(salaried_summary_job(spark, root))


# The facet choices of the standard India/UK female headcount view.
INDIA_UK_WOMEN = {"country": ["IN", "GB"], "gender": ["F"], "currency": ["INR", "GBP"]}


def facet_selection_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows of the India/UK female view: any chosen value per facet, all facets."""
    df = filter_facets(salaried_summary_job(spark, root), INDIA_UK_WOMEN)
    return df.select("row_seq", "period")


def senior_engineering_job(spark: SparkSession, root: str) -> DataFrame:
    """Exploration-grid rows: graded engineering staff costing at least 100k USD."""
    preds = [F.col("job_family") == "Engineering", F.col("ctc_usd") >= 100000,
             F.col("grade").isNotNull()]
    df = filter_columns(salaried_summary_job(spark, root), preds)
    return df.select("row_seq", "period", "ctc_usd")


def sorted_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows numbered per period by employee number (missing last), file order
    among equals, returned in period and position order."""
    df = sort_summary(salaried_summary_job(spark, root).select("period", "row_seq",
                                                               "employee_id"))
    return df.select("period", F.col("position").cast("bigint"), "row_seq", "employee_id")


def rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and local cost rolled up by country, company and grade per period."""
    df = group_rollup(salaried_summary_job(spark, root), ["country", "company_code", "grade"],
                      [F.count(F.lit(1)).alias("rows"),
                       F.sum("ctc").cast("decimal(38,4)").alias("sum_ctc")])
    return df.select("period", "level", "country", "company_code", "grade", "rows", "sum_ctc")


def kpi_trend_job(spark: SparkSession, root: str, first: str = REPORT_MONTHS[0],
                  last: str = REPORT_MONTHS[1]) -> DataFrame:
    """Mean and total US-dollar cost per month with the change from the month before.

    Months outside ``first`` to ``last`` are neither reported nor compared with.
    """
    rows = salaried_summary_job(spark, root).where(F.col("period").between(first, last))
    k = usd_kpis(rows).select("period", "avg_usd", "sum_usd")
    prev = k.select(shift_period("period", 1).alias("period"),
                    F.col("avg_usd").alias("prev_avg_usd"))
    out = k.join(prev, "period", "left")
    pct = F.when(F.col("prev_avg_usd") != 0,
                 F.lit(100.0) * (F.col("avg_usd") - F.col("prev_avg_usd")) / F.col("prev_avg_usd"))
    return out.select("period", "avg_usd", "sum_usd", "prev_avg_usd", pct.alias("change_pct"))


def approx_usd_median_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median US-dollar cost per period from a quantile sketch."""
    return approx_median(salaried_summary_job(spark, root), ["period"], "ctc_usd", "median_usd")


def approx_ctc_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of local cost per country and period."""
    df = salaried_summary_job(spark, root).where(F.col("country").isNotNull())
    q = approx_quantiles(df, ["period", "country"], "ctc", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return q.select("period", "country", *[F.col(c).cast("decimal(18,4)").alias(c)
                                           for c in ("p10", "p50", "p90")])


def bu_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """The business-unit label of each current salary row."""
    s = FeedSet(spark, root).current("salary_feed")
    return s.select("row_seq", bu_label("bu_code", "bu_name").alias("bu_label"))


def formatted_ctc_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual cost of each current salary row as display text ('1,234,568')."""
    s = FeedSet(spark, root).current("salary_feed")
    return s.select("row_seq", format_amount("ctc").alias("ctc_text"))
