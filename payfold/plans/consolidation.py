"""Jobs over the consolidated pay population: one record per employee and period.

Each function takes a session and the root folder of the tables and returns a DataFrame;
nothing runs until the caller acts on it (the upload index and lookup sizes are resolved
up front in small jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.functions import NULL_ID_KEY, shift_period
from payfold.operators.analytics import avg_ctc_by_source
from payfold.operators.enrich import (attach_increment, attach_level, attach_promotions,
                                      convert_currency, enrich_from_roster,
                                      fill_promotion_grade, latest_increment,
                                      latest_promotion, with_promotion_date)
from payfold.operators.history import month_range
from payfold.operators.populations import (KEY, first_rows, pay_rows, resolve_precedence,
                                           retainer_first_rows, roster_first_rows, with_fee)
from payfold.plans.inputs import PayInputs, load_inputs, load_rates
from payfold.plans.summary import build_summary, consolidated, summary_frame
from payfold.schemas import PAY_FEEDS, REPORT_MONTHS, USD
from payfold.sources.tables import FeedSet, read_table


def _pay_inputs(spark: SparkSession, root: str, roster: bool = False):
    fs = FeedSet(spark, root)
    names = list(PAY_FEEDS) + (["roster"] if roster else [])
    fs.resolve(names)
    return fs


def _winner_rows(fs: FeedSet) -> DataFrame:
    """One pay row per employee and period after source precedence."""
    return resolve_precedence(pay_rows({n: fs.current(n) for n in PAY_FEEDS}))


def current_population(spark: SparkSession, root: str) -> DataFrame:
    """Stacked current rows of the four pay feeds, conformed to one layout."""
    fs = _pay_inputs(spark, root)
    return pay_rows({n: fs.current(n) for n in PAY_FEEDS})


def population_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current rows per period and source, before any deduplication."""
    return current_population(spark, root).groupBy("period", "source") \
        .agg(F.count(F.lit(1)).alias("rows"))


def precedence_winners(spark: SparkSession, root: str) -> DataFrame:
    """The winning source and row per employee and period (null IDs as one group)."""
    fs = _pay_inputs(spark, root)
    return _winner_rows(fs).select("period", "employee_id", "source", "row_seq")


def roster_first_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The roster row supplying each employee's attributes per period."""
    fs = FeedSet(spark, root)
    return roster_first_rows(fs.current("roster")).select("period", "employee_id", "row_seq")


def retainer_first_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The first current retainer row per normalised employee number and period."""
    fs = FeedSet(spark, root)
    return retainer_first_rows(fs.current("retainer_feed")) \
        .select("period", "employee_id", "row_seq")


def retainer_population(spark: SparkSession, root: str) -> DataFrame:
    """Retainer population per period: first row per ID with parsed fee and annual cost."""
    fs = FeedSet(spark, root)
    first = retainer_first_rows(fs.current("retainer_feed"))
    return with_fee(first).select("period", "employee_id", "row_seq", "currency",
                                  F.col("fee_amount").alias("fee"),
                                  F.col("annual_ctc").alias("ctc"))


def latest_increment_job(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's increment strata from the latest year, per current upload."""
    fs = FeedSet(spark, root)
    return latest_increment(fs.current("increments")) \
        .select("period", "employee_id", "year", "increment_strata")


def headcount_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated employees per period and winning source (null-ID group counts once)."""
    fs = _pay_inputs(spark, root)
    return _winner_rows(fs).groupBy("period", "source").agg(
        F.count(F.lit(1)).alias("employees"),
        F.max(F.col("_ek") == F.lit(NULL_ID_KEY)).alias("null_id_group"))


def salary_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Current salary rows with nine attributes filled from the period's roster."""
    fs = FeedSet(spark, root)
    fs.resolve(["salary_feed", "roster"])
    df = enrich_from_roster(fs.current("salary_feed"), fs.current("roster"))
    return df.select("row_seq", "period", "employee_id", "work_site", "gender", "job_family",
                     "company_code", "country", "grade", "bu_name", "bu_code", "experience")


def salary_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Current salary rows converted to US dollars with the parsed rate table."""
    fs = FeedSet(spark, root)
    df = convert_currency(fs.current("salary_feed"), load_rates(spark, root))
    return df.select("row_seq", "currency", "fx_rate", "ctc_usd")


def promotion_grades(spark: SparkSession, root: str) -> DataFrame:
    """Current promotions paired with the raw salary rows of the same period and employee,
    blank promotion grades filled from the salary grade."""
    fs = FeedSet(spark, root)
    fs.resolve(["promotions", "salary_feed"])
    df = fill_promotion_grade(fs.current("promotions"), fs.current("salary_feed"))
    return df.select("period", "row_seq", "salary_row_seq", "employee_id", "promotion_grade")


def employees_with_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Every promotion of the period attached to each consolidated employee."""
    fs = _pay_inputs(spark, root)
    fs.resolve(["promotions"])
    w = _winner_rows(fs)
    p = with_promotion_date(fs.current("promotions"))
    return attach_promotions(w, p).select("period", "employee_id", "promotion_row_seq",
                                          "promotion_date")


def employees_with_increment(spark: SparkSession, root: str) -> DataFrame:
    """The latest increment strata attached to each consolidated employee."""
    fs = _pay_inputs(spark, root)
    fs.resolve(["increments"])
    w = attach_increment(_winner_rows(fs), latest_increment(fs.current("increments")))
    return w.select("period", "employee_id", "increment_strata")


def roster_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each roster employee's grade mapped to its level through the raw lookup."""
    fs = FeedSet(spark, root)
    first = roster_first_rows(fs.current("roster"))
    df = attach_level(first, read_table(spark, root, "grade_levels"))
    return df.select("period", "employee_id", "grade", "level")


def variable_pay_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Variable pay of each consolidated employee by the rule of its winning source."""
    fs = _pay_inputs(spark, root)
    w = _winner_rows(fs)
    return w.select("period", "employee_id", "source",
                    F.when(F.col("source").isin("Active", "HostCountry"),
                           F.col("variable_pay")).cast("decimal(18,4)").alias("variable_pay"))


def employees_latest_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Each consolidated employee with only the newest promotion of the period."""
    fs = _pay_inputs(spark, root)
    fs.resolve(["promotions"])
    p = latest_promotion(fs.current("promotions"), fs.current("salary_feed"))
    w = _winner_rows(fs).select("period", "_ek", "employee_id")
    out = w.join(p.drop("employee_id"), KEY, "left")
    return out.select("period", "employee_id", "promotion_row_seq", "promotion_date",
                      "promotion_grade")


def consolidated_pay(spark: SparkSession, root: str) -> DataFrame:
    """Pay columns of each consolidated employee by its winning source, with USD cost."""
    fs = _pay_inputs(spark, root)
    w = convert_currency(_winner_rows(fs), load_rates(spark, root))
    return w.select("period", "employee_id", "source", "currency", "ctc", "fixed_pay",
                    "retirals", "variable_pay", "retention_bonus", "other_benefits",
                    "total_pay", "fx_rate", "ctc_usd")


def consolidated_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive columns of each consolidated employee: own values, then the roster's."""
    fs = _pay_inputs(spark, root, roster=True)
    inputs = PayInputs(salary=fs.current("salary_feed"), roster=fs.current("roster"),
                       host=fs.current("host_feed"), overseas=fs.current("overseas_feed"),
                       retainers=fs.current("retainer_feed"))
    df = consolidated(inputs)
    return df.select("period", "employee_id", "work_site", "gender", "job_family",
                     "company_code", "country", "grade", "bu_name", "bu_code", "experience",
                     "bu_label")


def summary_row_set(spark: SparkSession, root: str) -> DataFrame:
    """The row set of the summary: employees x promotion pairings x matching levels."""
    fs = FeedSet(spark, root)
    inputs = load_inputs(spark, root, fs)
    inputs.rates = None
    inputs.increments = None
    df = summary_frame(inputs, "all")
    return df.select("period", "employee_id", "promotion_row_seq", "salary_row_seq",
                     "promotion_grade", "promotion_date", "level")


def summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The 24-column pay summary of every period, from current feeds, rates and levels."""
    return build_summary(load_inputs(spark, root))


def source_mean_ctc(spark: SparkSession, root: str) -> DataFrame:
    """Mean local-currency cost per winning source and period."""
    fs = _pay_inputs(spark, root)
    return avg_ctc_by_source(_winner_rows(fs))


def country_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated headcount: countries down, winning source across.

    The sources are known, so the cross-tab is one aggregation of conditional counts (an
    empty cell is 0) rather than a grouping followed by a pivot.
    """
    fs = _pay_inputs(spark, root, roster=True)
    w = _winner_rows(fs)
    r = first_rows(fs.current("roster")).select(*KEY, F.col("country").alias("_rc"))
    df = w.join(r, KEY, "left").withColumn("country", F.coalesce("country", "_rc"))
    names = {"Active": "active", "HostCountry": "host_country",
             "OverseasCompensation": "overseas_compensation", "Retainers": "retainers"}
    return df.groupBy("period", "country").agg(
        *[F.count_if(F.col("source") == s).alias(n) for s, n in names.items()])


def population_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Employees present in two or more pay populations of a period, and the winner."""
    fs = _pay_inputs(spark, root)
    pop = pay_rows({n: fs.current(n) for n in PAY_FEEDS})
    multi = (pop.where(F.col("employee_id").isNotNull())
             .groupBy(*KEY).agg(F.array_sort(F.collect_set("source")).alias("sources"))
             .where(F.size("sources") >= 2))
    win = resolve_precedence(pop).select(*KEY, "employee_id", F.col("source").alias("winner"))
    return multi.join(win, KEY).select("period", "employee_id", "sources", "winner")


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """The parsed US-dollar rate per source currency."""
    return load_rates(spark, root)


def usd_cost_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated employees, total and mean US-dollar cost per winning source and period.

    Local-currency means mix currencies; these figures compare the populations in one.
    """
    fs = _pay_inputs(spark, root)
    w = convert_currency(_winner_rows(fs), load_rates(spark, root))
    return w.groupBy("period", "source").agg(
        F.count(F.lit(1)).alias("employees"),
        F.coalesce(F.sum("ctc_usd"), F.lit(0)).cast("double").alias("sum_usd"),
        F.avg("ctc_usd").cast("double").alias("avg_usd"))


def usd_cost_bridge(spark: SparkSession, root: str, first: str = REPORT_MONTHS[0],
                    last: str = REPORT_MONTHS[1]) -> DataFrame:
    """What changed each month's US-dollar pay cost against the month before.

    Every employee's change falls into one column: joined, left, a cost missing in one of the
    months (``gap``), another population (``moved``) or another amount (``changed``). So the
    opening cost plus the five columns is the closing cost.
    """
    pay = (consolidated_pay(spark, root).where("employee_id is not null")
           .select("period", "employee_id", "source", "ctc_usd"))
    months = month_range(first, last)[1:]
    side = lambda df, p: df.where(F.col("period").isin(months)).select(
        "period", "employee_id", F.col("source").alias(f"{p}_source"), F.col("ctc_usd").alias(f"{p}_usd"))
    both = side(pay, "new").join(side(pay.withColumn("period", shift_period("period", 1)), "old"),
                                 ["period", "employee_id"], "full")
    new, old = (F.coalesce(c, F.lit(0).cast(USD)) for c in ("new_usd", "old_usd"))
    # One digit less before the point leaves room for all 14 decimals of a difference.
    change = new.cast("decimal(37,14)") - old.cast("decimal(37,14)")
    cause = (F.when(F.col("old_source").isNull(), "joined").when(F.col("new_source").isNull(), "left")
             .when(F.col("new_usd").isNull() != F.col("old_usd").isNull(), "gap")
             .when(F.col("new_source") != F.col("old_source"), "moved").otherwise("changed"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(USD)
    sums = both.withColumn("cause", cause).groupBy("period").agg(
        total(old).alias("opening_usd"),
        *[total(F.when(F.col("cause") == c, change)).alias(f"{c}_usd")
          for c in ("joined", "left", "gap", "moved", "changed")], total(new).alias("closing_usd"))
    every = spark.createDataFrame([(m,) for m in months], "period string")
    zero = F.lit(0).cast(USD)
    return every.join(sums, "period", "left").select(
        "period", *[F.coalesce(c, zero).alias(c) for c in sums.columns if c != "period"])
