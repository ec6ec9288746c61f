"""URL filter: written rules first, then a tree of path templates judged by labelled pages.

A URL's template is its host and path with variable segments (anything with a digit, or very
long) turned into wildcards. The templates of a host form a tree. A branch whose share of good
pages differs clearly from the rest of its parent stands for itself; others are merged into
the parent. A URL is judged by its deepest branch of its own, and rejected if too few of the
labelled pages there are good. The tree consists of counts, so no host is gathered in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_SEGMENT = 32
# Standard errors between a branch and the rest of its parent from which it is kept apart.
CLEARLY = 3.0
# Pages with the corpus-wide share of good ones that are added to each branch.
SMOOTHING = 10.0
LEAST_GOOD = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, parts, 1)
    lower = F.when(F.octet_length(host) == F.length(host), F.lower(host)).otherwise(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) for the host or a parent domain and the path's start."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        fits = (host == domain) | host.endswith(f".{domain}")
        found.append(F.when(fits & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def template(path: Column) -> Column:
    """The path's generalised segments."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(
        s.rlike("[0-9]") | (F.length(s) > LONGEST_SEGMENT), F.lit("*")).otherwise(s))


def _branches(rows: DataFrame) -> DataFrame:
    """``rows`` repeated for each branch from the host (depth 0) to the whole template."""
    return (rows.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("template"))))
            .withColumn("branch", F.expr("slice(template, 1, depth)"))
            .withColumn("parent", F.expr("if(depth > 0, slice(template, 1, depth - 1), null)")))


def template_tree(labelled: DataFrame, url: str = "url", good: str = "good") -> DataFrame:
    """``(host, branch, purity)`` of the branches that stand for themselves.

    A branch is judged by the pages that belong to no deeper one of these.
    """
    host, path = url_parts(labelled[url])
    rows = (labelled.where(labelled[good].isNotNull())
            .select(host.alias("host"), template(path).alias("template"), labelled[good].cast("int").alias("good"))
            .groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")))
    nodes = (_branches(rows).groupBy("host", "branch", "parent", "depth")
             .agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    above = nodes.select("host", F.col("branch").alias("parent"), F.col("n").alias("all_n"),
                         F.col("good").alias("all_good"))
    overall = rows.agg((F.sum("good") / F.sum("n")).alias("share"))
    rest = F.col("all_n") - F.col("n")
    share = (F.col("all_good") + 1) / (F.col("all_n") + 2)
    apart = F.abs(F.col("good") / F.col("n") - (F.col("all_good") - F.col("good")) / F.nullif(rest, F.lit(0)))
    error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / F.nullif(rest, F.lit(0))))
    own = (nodes.join(above, ["host", "parent"], "left")
           .where((F.col("depth") == 0) | (apart > CLEARLY * error)).select("host", "branch"))
    pooled = (_deepest(rows, own).groupBy("host", "branch")
              .agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    # The overall share is a single row.
    return (own.join(pooled, ["host", "branch"], "left").fillna(0, ["n", "good"]).join(F.broadcast(overall))
            .select("host", "branch", ((F.col("good") + SMOOTHING * F.col("share"))
                                       / (F.col("n") + SMOOTHING)).alias("purity")))


def _deepest(rows: DataFrame, own: DataFrame) -> DataFrame:
    """``rows``, one per host and template, with the deepest ``branch`` in ``own`` above each."""
    found = (_branches(rows.select("host", "template")).join(own.select("host", "branch"), ["host", "branch"])
             .groupBy("host", "template").agg(F.max_by("branch", "depth").alias("branch")))
    return rows.join(found, ["host", "template"])


def judge_urls(pages: DataFrame, labelled: DataFrame, allow: Sequence[str], block: Sequence[str],
               id_col: str = "page_id", url: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` of every page.

    ``labelled`` has URLs and a column ``good`` (1 or 0). The longest fitting rule decides;
    where none fits, the template tree does. Hosts without labelled pages, and null URLs or
    those without ``://`` (empty host and path), are allowed. Repeated rows give repeated
    results, empty tables an empty one or no rejected templates.
    """
    host, path = url_parts(pages[url])
    rows = pages.select(pages[id_col].alias(id_col), host.alias("host"), path.alias("path"),
                        template(path).alias("template"))
    tree = template_tree(labelled, url)
    bad = tree.where(F.col("purity") < LEAST_GOOD).select("host", "branch")
    rejected = (_deepest(rows.select("host", "template").distinct(), tree).join(bad, ["host", "branch"])
                .select("host", "template", F.lit(True).alias("rejected")))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    return (rows.join(rejected, ["host", "template"], "left").withColumn("rule", rule)
            .select(id_col, "host", "path", "rule",
                    F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
                    .when(F.col("rejected"), "block").otherwise("allow").alias("verdict")))
