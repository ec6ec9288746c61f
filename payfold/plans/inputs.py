"""Loading the inputs of a summary build from a root folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.operators.quality import quarantine_reasons
from payfold.sources.fx import read_fx_rates
from payfold.sources.tables import FeedSet, table_path


@dataclass
class PayInputs:
    """Current rows of every feed, the parsed rate table and the grade lookup.

    The four required feeds must be present; promotions, increments, retainers, rates and
    grade levels may be ``None``, which leaves their summary columns null.
    """

    salary: DataFrame
    roster: DataFrame
    host: DataFrame
    overseas: DataFrame
    retainers: DataFrame | None = None
    promotions: DataFrame | None = None
    increments: DataFrame | None = None
    rates: DataFrame | None = None
    grade_levels: DataFrame | None = None

    def check(self) -> None:
        for name in ("salary", "roster", "host", "overseas"):
            if getattr(self, name) is None:
                raise ValueError(f"required feed missing: {name}")


def load_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_fx_rates(spark, table_path(root, "fx_lines"))


def load_inputs(spark: SparkSession, root: str, feeds: FeedSet | None = None,
                optional: bool = True, drop_quarantined: bool = False) -> PayInputs:
    """Current feeds under ``root``; with ``optional=False`` only the four required ones.

    A missing required feed raises an error naming it. Optional inputs (retainers,
    promotions, increments, grade levels) that are absent are left out, so their summary
    columns are null; a missing rate file gives no rates and a warning. With
    ``drop_quarantined`` the salary feed keeps only rows without a quarantine reason
    (missing ID or cost, no rate, negative amount).
    """
    fs = feeds or FeedSet(spark, root)
    required = ["salary_feed", "roster", "host_feed", "overseas_feed"]
    missing = [n for n in required if not fs.has(n)]
    if missing:
        raise ValueError(f"required feed missing: {', '.join(missing)}")
    extra = [n for n in ("retainer_feed", "promotions", "increments")
             if optional and fs.has(n)]
    fs.resolve(required + extra)

    def get(name: str) -> DataFrame | None:
        return fs.current(name) if name in required or name in extra else None

    rates = load_rates(spark, root)
    salary = get("salary_feed")
    if drop_quarantined:
        salary = quarantine_reasons(salary, rates).where(~F.col("quarantined")) \
            .drop("reasons", "quarantined")
    levels = fs.raw("grade_levels") if optional and fs.has("grade_levels") else None
    return PayInputs(
        salary=salary, roster=get("roster"), host=get("host_feed"),
        overseas=get("overseas_feed"), retainers=get("retainer_feed"),
        promotions=get("promotions"), increments=get("increments"),
        rates=rates if optional else None, grade_levels=levels,
    )
