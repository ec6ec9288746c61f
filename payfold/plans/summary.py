"""The monthly pay summary.

One lazy plan per build::

    salary    -> salaried pay  -+
    host      -> host pay      -+-> union -> precedence -> roster attributes -> BU label
    overseas  -> overseas pay  -+      -> increment -> promotions -> US-dollar cost -> level
    retainers -> annual fee    -+

The roster is joined once, after precedence, rather than once per population: the roster
row per employee is unique, the winner depends only on source and file order, and no pay
formula reads a roster attribute, so the result is the same with a quarter of the joins.
Every employee-level join is on ``(period, _ek)``, the partitioning of the precedence
window, so after the first shuffle the plan joins without moving data again. The lookups
(rates and grade levels) come after them: they are broadcast when small, and if one were
too large it would cost a single shuffle rather than break the shared partitioning.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.functions import bu_label, own_key
from payfold.operators.enrich import (attach_increment, attach_level, attach_promotions,
                                      attach_roster_attributes, convert_currency,
                                      count_promotion_pairs, fill_promotion_grade, latest_increment,
                                      latest_promotion)
from payfold.operators.populations import (first_rows, pay_rows, resolve_precedence,
                                           retainer_ids)
from payfold.plans.inputs import PayInputs
from payfold.schemas import COPIES, SUMMARY_COLUMNS


def population(inputs: PayInputs) -> DataFrame:
    """All pay rows of the four populations, conformed and stacked."""
    return pay_rows({"salary_feed": inputs.salary, "host_feed": inputs.host,
                     "overseas_feed": inputs.overseas, "retainer_feed": inputs.retainers})


def winners(inputs: PayInputs) -> DataFrame:
    """One pay row per employee and period after source precedence."""
    return resolve_precedence(population(inputs))


def consolidated(inputs: PayInputs, convert: bool = True) -> DataFrame:
    """Winners with roster-filled attributes, the BU label and (with ``convert``) the
    US-dollar cost."""
    w = attach_roster_attributes(winners(inputs), first_rows(inputs.roster))
    w = w.withColumn("bu_label", bu_label("bu_code", "bu_name"))
    return usd_cost(w, inputs) if convert else w


def usd_cost(df: DataFrame, inputs: PayInputs) -> DataFrame:
    """Add ``fx_rate`` and ``ctc_usd``; both null when no rate table is given."""
    if inputs.rates is not None:
        return convert_currency(df, inputs.rates)
    return df.withColumns({"fx_rate": F.lit(None).cast("decimal(19,10)"),
                           "ctc_usd": F.lit(None).cast("decimal(38,14)")})


# Table tags that keep the own keys of rows without an ID apart across tables.
_KEY_TAGS = {"salary": 1, "roster": 2, "host": 3, "overseas": 4, "retainers": 5,
             "promotions": 6, "increments": 7}


def keep_null_ids(inputs: PayInputs) -> PayInputs:
    """Inputs in which every row without an employee ID is its own employee.

    By default rows without an ID form one employee that matches the ID-less rows of the
    other feeds and of the roster, promotions and increments, as the monthly job always
    did. Under this rule they match nothing, so no group of ID-less rows is paired with
    another.
    """
    def keyed(name: str, df: DataFrame | None) -> DataFrame | None:
        if df is None:
            return None
        if name == "retainers" and "employee_id" not in df.columns:
            df = retainer_ids(df)
        return df.withColumn("_ek", own_key(_KEY_TAGS[name]))

    return replace(inputs, **{n: keyed(n, getattr(inputs, n)) for n in _KEY_TAGS})


def summary_frame(inputs: PayInputs, promotions: str = "all",
                  null_ids: str = "group", counted: bool = False) -> DataFrame:
    """The summary with its row-set columns (``promotion_row_seq``, ``salary_row_seq``).

    ``promotions="all"`` pairs every promotion of the period with every raw salary row of
    the employee, as the monthly job always did, so p promotions and s salary rows give
    p x max(s, 1) rows. ``promotions="latest"`` keeps one row per employee: the newest
    promotion, its blank grade filled from the employee's last salary row.
    ``null_ids="keep"`` makes each row without an ID its own employee (see
    ``keep_null_ids``); the default ``"group"`` treats all of them as one employee.
    With ``counted``, equal pairs of an employee are one row with their number in ``copies``,
    and ``promotion_row_seq`` and ``salary_row_seq`` are left out.
    """
    inputs.check()
    if null_ids == "keep":
        inputs = keep_null_ids(inputs)
    elif null_ids != "group":
        raise ValueError(f"null_ids must be 'group' or 'keep', not {null_ids!r}")
    # Employee-keyed joins first, on the precedence window's partitioning; the lookups
    # (rates, then levels) last, so a lookup too large to broadcast costs one shuffle each.
    df = consolidated(inputs, convert=False)
    if inputs.increments is not None:
        df = attach_increment(df, latest_increment(inputs.increments))
    else:
        df = df.withColumn("increment_strata", F.lit(None).cast("string"))
    cols = ("promotion_row_seq", "salary_row_seq", "promotion_grade", "promotion_date")
    if inputs.promotions is None:
        df = df.withColumns({"promotion_row_seq": F.lit(None).cast("bigint"),
                             "salary_row_seq": F.lit(None).cast("bigint"),
                             "promotion_grade": F.lit(None).cast("string"),
                             "promotion_date": F.lit(None).cast("date")})
    elif promotions == "latest":
        p = latest_promotion(inputs.promotions, inputs.salary) \
            .withColumn("salary_row_seq", F.lit(None).cast("bigint"))
        df = attach_promotions(df, p, cols)
    elif promotions == "all" and counted:
        df = attach_promotions(df, count_promotion_pairs(inputs.promotions, inputs.salary),
                               ("promotion_grade", "promotion_date", COPIES),
                               row=("promotion_grade", "promotion_date", "piece"))
    elif promotions == "all":
        pairs = fill_promotion_grade(inputs.promotions, inputs.salary) \
            .withColumn("promotion_row_seq", F.col("row_seq"))
        df = attach_promotions(df, pairs, cols)
    else:
        raise ValueError(f"promotions must be 'all' or 'latest', not {promotions!r}")
    df = usd_cost(df, inputs)
    if inputs.grade_levels is not None:
        df = attach_level(df, inputs.grade_levels, "grade")
    else:
        df = df.withColumn("level", F.lit(None).cast("string"))
    return df.withColumn("variable_pay", F.when(F.col("source").isin("Active", "HostCountry"),
                                                F.col("variable_pay")))


def project_summary(df: DataFrame, *more: str) -> DataFrame:
    """``period`` and the 24 summary columns in order, typed, null-padded, then ``more`` columns."""
    present = set(df.columns)
    return df.selectExpr("period", *[
        f"CAST({'`' + n + '`' if n in present else 'NULL'} AS {t.simpleString()}) AS `{n}`"
        for n, t in SUMMARY_COLUMNS], *more)


def counted_summary(inputs: PayInputs, promotions: str = "all",
                    null_ids: str = "group") -> DataFrame:
    """The rows of ``build_summary`` with ``copies``: equal promotion pairings are one row.

    Its size grows with the feeds, while the pairings of the rows without an employee number
    grow with the product of two feeds.
    """
    df = summary_frame(inputs, promotions, null_ids, counted=True)
    copies = F.coalesce(COPIES, F.lit(1)) if COPIES in df.columns else F.lit(1)
    return project_summary(df.withColumn(COPIES, copies), COPIES)


def repeat_copies(counted: DataFrame) -> DataFrame:
    """Every row as many times as its ``copies`` say, without that column."""
    return counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(COPIES)))).drop("_copy", COPIES)


def build_summary(inputs: PayInputs, promotions: str = "all",
                  null_ids: str = "group") -> DataFrame:
    """The 24-column pay summary of every period present in the inputs."""
    return repeat_copies(counted_summary(inputs, promotions, null_ids))
