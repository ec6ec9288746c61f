"""The monthly pay views over the stored summary: headline figures, the filter panel's value
lists, the chart series and the cross-tabulation.

These read the 24-column summary (all four populations, promotions multiplying rows as the
monthly job does), where the salaried reports read only the salaried rows. The summary is built
once and stored, equal rows once with their number; each view reads the columns that it needs. ``summary_path`` names a
summary stored by an earlier run; when omitted, one is stored first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.operators.analytics import (avg_ctc_by_country, avg_ctc_by_source,
                                         avg_usd_by_currency, facet_values, filter_experience,
                                         filter_facets, filtered_kpi_report, kpi_report, subtotal_pivot)
from payfold.plans.monthly import read_counted_summary, store_ready_summary
from payfold.schemas import SUMMARY_FACETS
from payfold.session import work_dir

HEADLINES = ("avg_usd", "min_usd", "max_usd", "median_usd", "sum_usd", "sum_fixed", "sum_total")
# The chosen employees of the standard report, and their years of experience.
CHOSEN = {"source": ["Active", "HostCountry"], "gender": ["F"], "level": ["L1", "L2", "L3"]}
EXPERIENCE = (0.0, 15.0)
# Sources and work sites that have columns of their own in the cross-tabulation.
PIVOT_SOURCES = {"active": "Active", "host_country": "HostCountry",
                 "overseas_compensation": "OverseasCompensation", "retainers": "Retainers"}
PIVOT_SITES = ("Onsite", "Offshore")


def _summary(spark: SparkSession, root: str, summary_path: str | None) -> DataFrame:
    path = summary_path
    if path is None:
        path = work_dir(spark, "summary_views")
        store_ready_summary(spark, root, path)
    return read_counted_summary(spark, path)


def summary_kpi_report(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Headline figures per period of the summary rows inside the default experience range
    (0 to the truncated largest experience of the period; missing counts as 0)."""
    return filtered_kpi_report(_summary(spark, root, summary_path))


def summary_facet_values(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Per period, the sorted value list of each of the eleven summary filter facets."""
    return facet_values(_summary(spark, root, summary_path), SUMMARY_FACETS, by=("period",))


def summary_avg_ctc_by_source(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Mean local cost per source and period over summary rows (currencies mixed)."""
    return avg_ctc_by_source(_summary(spark, root, summary_path))


def summary_avg_ctc_by_country(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Mean local cost per country and period over summary rows."""
    return avg_ctc_by_country(_summary(spark, root, summary_path))


def summary_avg_usd_by_currency(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Mean US-dollar cost per currency and period over summary rows."""
    return avg_usd_by_currency(_summary(spark, root, summary_path))


def filtered_report(summary: DataFrame, selections: Mapping[str, Sequence], lo: float, hi: float) -> DataFrame:
    """What the dashboard shows for a filter, a row per period, figure and item.

    Seven headline figures (item null), then mean cost by source and by country and mean US-dollar
    cost by currency, with the source, country or currency as item.
    """
    kept = filter_experience(filter_facets(summary, selections), lo, hi)
    headlines = kpi_report(kept).unpivot("period", list(HEADLINES), "figure", "value").select(
        "period", "figure", F.lit(None).cast("string").alias("item"), "value")
    series = {"avg_ctc_by_source": avg_ctc_by_source, "avg_ctc_by_country": avg_ctc_by_country,
              "avg_usd_by_currency": avg_usd_by_currency}
    for figure, means in series.items():
        headlines = headlines.union(means(kept).toDF("period", "item", "value").select(
            "period", F.lit(figure).alias("figure"), "item", "value"))
    return headlines


def dashboard_report(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Headline figures and chart series of the chosen employees, from the stored summary."""
    return filtered_report(_summary(spark, root, summary_path), CHOSEN, *EXPERIENCE)


def summary_pivot(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Companies and countries down with subtotals, sources and work sites across."""
    across = {f"{name}_{site.lower()}": {"source": source, "work_site": site}
              for name, source in PIVOT_SOURCES.items() for site in PIVOT_SITES}
    rows = ["company_code", "country"]
    table = subtotal_pivot(_summary(spark, root, summary_path), rows, across, "ctc_usd", "usd")
    first = ["period", "level", *rows]
    return table.select(*first, *[c for c in table.columns if c not in first])
