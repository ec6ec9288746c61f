"""Reports over a pay summary: headline KPIs, grouped means, facets, filters, rollups,
pivots and ordering.

Every operator takes a summary-shaped DataFrame and grouping columns (``period`` by
default), so the same code serves one filtered period or a whole history. Aggregates are
single ``groupBy`` passes with map-side partial aggregation; money is summed exactly in
decimal and converted to double only at the end. Missing measures are skipped, a sum over
nothing is 0 and the other statistics are null, as the dashboard showed them.

A summary may list equal rows once and say in ``copies`` how many there are. ``mean_by`` and the
means built on it, ``kpi_report`` and ``subtotal_pivot`` then count each of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfold.operators.ranking import exact_median, number_within_groups, value_counts_median
from payfold.schemas import COPIES
from payfold.session import ensure_checkpoint_dir

BY_PERIOD = ("period",)


def _few(by: Sequence[str]) -> bool:
    """Groups by period (or nothing) are few: one per month."""
    return set(by) <= {"period"}


def _dbl(c: Column) -> Column:
    return c.cast("double")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def _copies(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def _amount(df: DataFrame, value: str) -> Column:
    """``value`` of all the equal rows that a row stands for, exact."""
    if COPIES not in df.columns:
        return F.col(value)
    kind = df.schema[value].dataType
    # Digits for up to MOST_COPIES copies; a row that stands for itself needs none.
    single = F.col(value).cast(f"decimal({min(kind.precision, 33)},{kind.scale})")
    return F.when(F.col(COPIES) == 1, F.col(value)).otherwise(single * F.col(COPIES).cast("decimal(4,0)")) \
        .cast(f"decimal({min(kind.precision + 4, 38)},{kind.scale})")


def _mean(df: DataFrame, value: str) -> Column:
    """The mean over all rows, equal ones counted; rounded as ``avg`` rounds decimals."""
    if COPIES not in df.columns:
        return F.avg(value)
    scale = df.schema[value].dataType.scale
    total, n = F.sum(_amount(df, value)), F.sum(F.when(F.col(value).isNotNull(), _copies(df)))
    # 20 digits before the point leave a quotient 18 decimals; a larger total is divided as a double.
    exact = (total.try_cast(f"decimal({20 + scale},{scale})") / n).cast(f"decimal(38,{scale + 4})")
    return F.coalesce(_dbl(exact), _dbl(total) / n)


def usd_kpis(df: DataFrame, by: Sequence[str] = BY_PERIOD, value: str = "ctc_usd") -> DataFrame:
    """Mean, minimum, maximum and sum of US-dollar cost per group (repeats count)."""
    return df.groupBy(*by).agg(
        _dbl(F.avg(value)).alias("avg_usd"),
        _dbl(F.min(value)).alias("min_usd"),
        _dbl(F.max(value)).alias("max_usd"),
        _dbl(_sum0(value)).alias("sum_usd"),
    )


def usd_median(df: DataFrame, by: Sequence[str] = BY_PERIOD, value: str = "ctc_usd") -> DataFrame:
    """Exact median of US-dollar cost per group; null for a group without a value."""
    groups = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    med = exact_median(df, by, value, "median_usd")
    return groups.join(med, list(by), "left").select(*by, "median_usd")


def component_totals(df: DataFrame, by: Sequence[str] = ("period", "currency")) -> DataFrame:
    """Row count and exact sums of fixed and total pay, in local currency, per group.

    Sums never mix currencies when ``currency`` is among ``by``; a null currency forms its
    own group.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0("fixed_pay").cast("decimal(38,4)").alias("sum_fixed"),
        _sum0("total_pay").cast("decimal(38,4)").alias("sum_total"),
    )


def mean_by(df: DataFrame, by: Sequence[str], key: str, value: str, name: str) -> DataFrame:
    """Mean of non-null ``value`` per non-null ``key`` (and ``by``); null when none."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(*by, key).agg(_dbl(_mean(df, value)).alias(name)))


def avg_ctc_by_source(df: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Mean local-currency cost per source (currencies mixed as they are)."""
    return mean_by(df, by, "source", "ctc", "avg_ctc")


def avg_ctc_by_country(df: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Mean local-currency cost per country; rows without a country are left out."""
    return mean_by(df, by, "country", "ctc", "avg_ctc")


def avg_usd_by_currency(df: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Mean US-dollar cost per currency; a currency without a rate keeps a null mean."""
    return mean_by(df, by, "currency", "ctc_usd", "avg_usd")


def kpi_report(df: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """The headline figures per group, one row per group that has rows.

    Mean, minimum, maximum and median of US-dollar cost (null without a value), and the
    sums of US-dollar cost and of local fixed and total pay (0 without a value).

    Rows are first added up per cost, which leaves few rows for the median; the sums are read from
    the same stored result, so the input is computed once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    costs = df.groupBy(*by, "ctc_usd").agg(
        F.sum(_copies(df)).alias("_n"), F.sum(_amount(df, "ctc_usd")).alias("_usd"),
        F.sum(_amount(df, "fixed_pay")).alias("_fixed"), F.sum(_amount(df, "total_pay")).alias("_total")).checkpoint()
    valued = F.sum(F.when(F.col("ctc_usd").isNotNull(), F.col("_n")))
    kpis = costs.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        (_dbl(F.sum("_usd")) / valued).alias("avg_usd"),
        _dbl(F.min("ctc_usd")).alias("min_usd"),
        _dbl(F.max("ctc_usd")).alias("max_usd"),
        _dbl(_sum0("_usd")).alias("sum_usd"),
        _dbl(_sum0("_fixed")).alias("sum_fixed"),
        _dbl(_sum0("_total")).alias("sum_total"),
    )
    med = value_counts_median(costs, by, "ctc_usd", "_n", "median_usd")
    return kpis.join(med, list(by), "left").select(
        *by, "rows", "avg_usd", "min_usd", "max_usd", "sum_usd", "median_usd",
        "sum_fixed", "sum_total")


def filtered_kpi_report(summary: DataFrame, selections: Mapping[str, Sequence] | None = None,
                        lo: float | None = None, hi: float | None = None,
                        by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Headline figures of the rows chosen on the filter panel.

    Facet selections (OR within a facet, AND across facets) and the experience range (missing
    counted as 0; omitted bounds from the unfiltered summary's default range per group) are
    applied, then ``kpi_report``. A group with no matching rows gives no report row.
    """
    bounds = experience_bounds(summary, by)
    kept = filter_experience(filter_facets(summary, selections or {}), lo, hi, bounds=bounds,
                             by=by)
    return kpi_report(kept, by)


def usd_cost_by_bu(df: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Rows, sum and mean of US-dollar cost per business-unit label."""
    return df.groupBy(*by, "bu_label").agg(
        F.count(F.lit(1)).alias("rows"),
        _dbl(_sum0("ctc_usd")).alias("sum_usd"),
        _dbl(F.avg("ctc_usd")).alias("avg_usd"),
    )


def facet_values(df: DataFrame, facets: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct non-null values of each facet, numbered from 1 per facet.

    One scan unpivots all facets; values are compared as text in code-point order, so
    case and blanks are kept. Facets do not narrow one another. With ``by`` (for example
    ``period``) the lists are made per group.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"))
        for f in facets]))
    vals = (df.select(*by, pairs.alias("_fv")).select(*by, "_fv.facet", "_fv.value")
            .where(F.col("value").isNotNull()).distinct())
    numbered = number_within_groups(vals, [*by, "facet"], [F.col("value").asc()],
                                    few_groups=_few(by))
    return numbered.select(*by, "facet", "value", F.col("position").cast("int"))


def experience_bounds(df: DataFrame, by: Sequence[str] = BY_PERIOD,
                      column: str = "experience") -> DataFrame:
    """Default experience range per group: 0 to the largest value truncated toward zero
    (12.5 gives 12), or 0 to 0 when every value is missing."""
    x = F.col(column)
    top = F.max(F.when(~F.isnan(x), x))
    return df.groupBy(*by).agg(
        F.lit(0).alias("lo"),
        F.coalesce(top.try_cast("int"), F.lit(0)).alias("hi"),
    )


def filter_experience(df: DataFrame, lo: float | None = None, hi: float | None = None,
                      bounds: DataFrame | None = None, column: str = "experience",
                      by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Keep rows whose experience, missing counted as 0, lies in [lo, hi].

    Omitted bounds come from ``bounds`` (or ``experience_bounds`` of ``df``) per group, so
    values above the truncated maximum and negative values are dropped.
    """
    x = F.coalesce(F.col(column), F.lit(0.0))
    if lo is not None and hi is not None:
        return df.where(x.between(lo, hi))
    b = bounds if bounds is not None else experience_bounds(df, by, column)
    # One row per period: bounded by the number of months, so always broadcast.
    b = F.broadcast(b.select(*by, F.col("lo").alias("_lo"), F.col("hi").alias("_hi")))
    low = F.lit(lo) if lo is not None else F.col("_lo")
    high = F.lit(hi) if hi is not None else F.col("_hi")
    return df.join(b, list(by), "inner").where(x.between(low, high)).drop("_lo", "_hi")


def facet_predicate(selections: Mapping[str, Sequence]) -> Column:
    """OR within a facet, AND across facets; an empty selection filters nothing.

    A null value never equals a chosen value, so it fails every non-empty selection.
    """
    preds = [F.col(col).isin(list(vals)) for col, vals in selections.items() if vals]
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def filter_facets(df: DataFrame, selections: Mapping[str, Sequence]) -> DataFrame:
    """Rows matching every non-empty facet selection."""
    return df.where(facet_predicate(selections))


def filter_columns(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows passing every ad hoc predicate; a null in a tested column fails."""
    return df.where(reduce(lambda a, b: a & b, predicates, F.lit(True)))


def group_rollup(df: DataFrame, rows: Sequence[str], aggs: Sequence[Column],
                 by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Aggregates at every prefix of ``rows`` (all, all but last, ..., none) per ``by``.

    ``level`` is the number of ``rows`` columns used; unused columns are null, and a null
    in a used column is a real null group, told apart by ``level``.
    """
    sets = [[*by, *rows[:k]] for k in range(len(rows), -1, -1)]
    level = F.lit(len(rows)) - reduce(lambda a, b: a + b,
                                      [F.grouping(c).cast("int") for c in rows])
    return df.groupingSets(sets, *by, *rows).agg(*aggs, level.cast("int").alias("level"))


def pivot_table(df: DataFrame, rows: Sequence[str], column: str, values: Sequence[str],
                agg: Column, names: Mapping[str, str] | None = None,
                fill: object = None) -> DataFrame:
    """Cross-tabulate: one row per ``rows`` group, one column per known ``column`` value.

    Listing the values keeps this to one aggregation pass. An empty cell is null unless
    ``fill`` is given; a null row key forms its own row.
    """
    out = df.groupBy(*rows).pivot(column, list(values)).agg(agg)
    if fill is not None:
        out = out.fillna(fill, subset=list(values))
    for v, n in (names or {}).items():
        out = out.withColumnRenamed(v, n)
    return out


def subtotal_pivot(df: DataFrame, rows: Sequence[str], columns: Mapping[str, Mapping[str, object]],
                   amount: str, suffix: str, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Cross-tabulate row counts and sums of ``amount``, with subtotals down the ``rows``.

    ``columns`` names each combination across and gives the column values that it stands for
    (``{"active_onsite": {"source": "Active", "work_site": "Onsite"}}``). Each combination has two
    cells, ``<name>_rows`` (0 when empty) and ``<name>_<suffix>`` (null when empty); ``all_rows`` and
    ``all_<suffix>`` count every row, also those of no combination. Levels are those of
    ``group_rollup``. Rows are added up per combination first, so subtotals read few rows.
    """
    across = list(dict.fromkeys(c for values in columns.values() for c in values))
    cells = df.groupBy(*by, *rows, *across).agg(
        F.sum(_copies(df)).alias("_rows"), F.sum(_amount(df, amount)).alias("_amount"))
    kind = df.schema[amount].dataType
    aggs = []
    for name, values in [*columns.items(), ("all", {})]:
        chosen = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in values.items()], F.lit(True))
        aggs += [F.coalesce(F.sum(F.when(chosen, F.col("_rows"))), F.lit(0)).cast("bigint").alias(f"{name}_rows"),
                 F.sum(F.when(chosen, F.col("_amount"))).cast(kind).alias(f"{name}_{suffix}")]
    return group_rollup(cells, rows, aggs, by)


def sort_summary(df: DataFrame, by: Sequence[Column] | None = None,
                 groups: Sequence[str] = BY_PERIOD, name: str = "position") -> DataFrame:
    """Number rows per group in order (employee ID ascending, missing last, then file
    order by default) and return them sorted by group and position.

    The sort that numbers the rows also puts them in this order, if the groups are periods.
    """
    order = list(by) if by else [F.col("employee_id").asc_nulls_last(), F.col("row_seq").asc()]
    numbered = number_within_groups(df, groups, order, name=name, few_groups=_few(groups))
    return numbered if _few(groups) else numbered.orderBy(*groups, name)


def approx_median(df: DataFrame, by: Sequence[str], value: str, name: str,
                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch.

    The result is a value of the group; its rank is within ``n / accuracy`` of the middle.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(_dbl(F.percentile_approx(value, 0.5, accuracy)).alias(name)))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     quantiles: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group, one column per entry of ``quantiles``."""
    qs = list(quantiles.values())
    sketch = F.percentile_approx(value, qs, accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*by).agg(sketch.alias("_q"))
    return g.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])


def approx_distinct(df: DataFrame, by: Sequence[str], column: str, name: str,
                    rsd: float = 0.005) -> DataFrame:
    """Approximate count of distinct non-null values per group (HyperLogLog++)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(name))
