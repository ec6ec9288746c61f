"""The four pay populations and the rules that pick one record per employee.

Each feed is conformed to one *pay row* layout: its own ID, currency, cost, the pay
components its population's formulas give, and the descriptive attributes it carries.
Stacking the populations and keeping one row per employee and period is then a union and
one ranking window.

All employee keys go through ``_ek``: the ID, or one shared value for every missing ID, so
that null IDs form one group in windows and match each other in joins without the extra
shuffle a null-safe join key would cost. Windows and joins on ``(period, _ek)`` share one
hash partitioning, so the joins that follow a dedup do not shuffle it again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfold.functions import (annualize_fee, employee_key, fee_frequency, host_pay,
                               normalize_id, overseas_pay, parse_decimal_text, salaried_pay)
from payfold.operators.ranking import top_row

KEY = ["period", "_ek"]

# Source ranks. The record kept for an employee is the one with the largest rank, so a
# retainer record beats an overseas one, which beats host-country, which beats salaried.
SOURCE_RANKS = {"Active": 1, "HostCountry": 2, "OverseasCompensation": 3, "Retainers": 4}
# Sources of which a repeated employee's first row counts; of the others the last one does.
FIRST_ROW_SOURCES = ("Retainers",)
OTHER_RANK = 99

MONEY = "decimal(18,4)"
PAY_LAYOUT: list[tuple[str, str]] = [
    ("period", "string"), ("row_seq", "bigint"), ("employee_id", "bigint"),
    ("_ek", "bigint"), ("source", "string"), ("currency", "string"), ("ctc", MONEY),
    ("fixed_pay", MONEY), ("retirals", MONEY), ("variable_pay", MONEY),
    ("retention_bonus", MONEY), ("other_benefits", MONEY), ("total_pay", MONEY),
    ("work_site", "string"), ("gender", "string"), ("job_family", "string"),
    ("company_code", "string"), ("country", "string"), ("grade", "string"),
    ("bu_name", "string"), ("bu_code", "string"), ("experience", "double"),
]


def _key(df: DataFrame) -> Column:
    """The employee key: kept when the caller has already set one, else the ID with all
    missing IDs as one group."""
    return F.col("_ek") if "_ek" in df.columns else employee_key()


def _layout(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Select the pay-row layout in order, null-padding columns the feed lacks.

    Plain and null columns are written as one SQL projection (one call into the JVM);
    only the derived columns are built as expressions.
    """
    present = set(df.columns)
    derived = {f"_d_{n}": exprs[n] for n, _ in PAY_LAYOUT if n in exprs}
    source = {n: (f"`_d_{n}`" if f"_d_{n}" in derived else f"`{n}`" if n in present else "NULL")
              for n, _ in PAY_LAYOUT}
    return df.withColumns(derived).selectExpr(
        *[f"CAST({source[n]} AS {t}) AS `{n}`" for n, t in PAY_LAYOUT])


def salary_pay_rows(salary: DataFrame) -> DataFrame:
    """Salaried staff: missing pay components count as zero."""
    pay = salaried_pay()
    return _layout(salary, {"source": F.lit("Active"), "_ek": _key(salary), **pay})


def host_pay_rows(host: DataFrame) -> DataFrame:
    """Host-country assignees: fixed = cost - VC, total = cost + VC, variable pay = VC."""
    pay = host_pay()
    return _layout(host, {"source": F.lit("HostCountry"), "_ek": _key(host),
                          "variable_pay": F.col("vc"), "retention_bonus": F.lit(None),
                          **pay})


def overseas_pay_rows(overseas: DataFrame) -> DataFrame:
    """Overseas staff: total is the sum of four components; no variable pay column."""
    return _layout(overseas, {"source": F.lit("OverseasCompensation"),
                              "_ek": _key(overseas), "total_pay": overseas_pay()})


def retainer_ids(retainers: DataFrame) -> DataFrame:
    """Add ``employee_id`` read from the typed ``raw_id`` (digits kept for text IDs)."""
    return retainers.withColumn("employee_id", normalize_id("raw_id"))


def retainer_pay_rows(retainers: DataFrame) -> DataFrame:
    """Retainers: annual cost from fee and frequency; other amounts pass through."""
    r = retainers if "employee_id" in retainers.columns else retainer_ids(retainers)
    return _layout(r, {"source": F.lit("Retainers"), "_ek": _key(r),
                       "ctc": annualize_fee("fee", "fee_frequency")})


def with_fee(retainers: DataFrame) -> DataFrame:
    """Parsed fee, normalised frequency and annual cost of raw retainer rows."""
    return retainers.select("*", parse_decimal_text("fee").alias("fee_amount"),
                            fee_frequency("fee_frequency").alias("frequency"),
                            annualize_fee("fee", "fee_frequency").alias("annual_ctc"))


def pay_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and stack the pay feeds given (by table name) into one population table."""
    builders = {"salary_feed": salary_pay_rows, "host_feed": host_pay_rows,
                "overseas_feed": overseas_pay_rows, "retainer_feed": retainer_pay_rows}
    parts = [builders[name](df) for name, df in feeds.items() if df is not None]
    return union_populations(*parts)


def union_populations(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a population are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def source_rank(ranks: Mapping[str, int] = SOURCE_RANKS) -> Column:
    m = F.create_map(*[x for k, v in ranks.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.col("source")), F.lit(OTHER_RANK))


def resolve_precedence(pop: DataFrame, ranks: Mapping[str, int] = SOURCE_RANKS) -> DataFrame:
    """One row per employee and period: largest source rank, then its place in its file.

    Of repeated retainers the first row counts, of people repeated in another feed the last.
    Null IDs form one group. Removing a losing row never changes the winner, because the
    order is total within a group (``row_seq`` is unique within a source).
    """
    place = F.when(F.col("source").isin(*FIRST_ROW_SOURCES), -F.col("row_seq")).otherwise(F.col("row_seq"))
    return top_row(pop.withColumn("_rank", source_rank(ranks)).withColumn("_place", place), KEY,
                   [F.desc("_rank"), F.desc("_place")]).drop("_rank", "_place")


def first_rows(df: DataFrame) -> DataFrame:
    """First row in file order per employee and period; null IDs form one group.

    Byte-identical repeats share a ``row_seq``, so any of them may stand for the group.
    """
    if "_ek" not in df.columns:
        df = df.withColumn("_ek", employee_key())
    return top_row(df, KEY, [F.asc("row_seq")])


def last_rows(df: DataFrame) -> DataFrame:
    """Last row in file order per employee and period."""
    if "_ek" not in df.columns:
        df = df.withColumn("_ek", employee_key())
    return top_row(df, KEY, [F.desc("row_seq")])


def roster_first_rows(roster: DataFrame) -> DataFrame:
    """The roster row that supplies an employee's attributes in a period.

    The shared vacancy ID is an ordinary ID here; the partial window-group limit before
    the shuffle keeps its many rows from landing in one task.
    """
    return first_rows(roster)


def retainer_first_rows(retainers: DataFrame) -> DataFrame:
    """First retainer row per normalised employee number and period."""
    r = retainers if "employee_id" in retainers.columns else retainer_ids(retainers)
    return first_rows(r)
