"""Approximate analytics with bounded error, cheap enough for the whole history.

* distinct authors per repo: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation -- sketches merge on the map side, so the
  shuffle carries one small sketch per repo and partition.
* time-to-merge quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with accuracy 10,000, i.e. rank error at most 0.01%.
* label heavy hitters: per-label counts with map-side combining are exact and
  their shuffle is bounded by (partitions x labels), so the estimate is the
  count itself; the threshold uses the total number of label uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubstar.functions.timestamps import hours_between, parse_utc
from hubstar.functions.urls import repo_of
from hubstar.plans.current import latest_facts
from hubstar.plans.warehouse import label_occurrences


def approx_distinct_authors(prs: DataFrame, issues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null author logins per repository over PRs and issues."""
    rows = prs.select(repo_of("url").alias("repo"), F.col("user.login").alias("login")).unionByName(
        issues.select(repo_of("url").alias("repo"), F.col("user.login").alias("login")))
    return rows.groupBy("repo").agg(
        F.approx_count_distinct("login", rsd).cast("double").alias("authors_estimate"))


def approx_time_to_merge_quantiles(prs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact merged count and approximate p50/p90/p99 hours to merge per repository."""
    latest = latest_facts(prs, repo=repo_of("url"), merged=F.col("merged"), c=parse_utc("created_at"), m=parse_utc("merged_at"))
    merged = latest.where(F.col("merged") & F.col("c").isNotNull() & F.col("m").isNotNull())
    q = F.percentile_approx(hours_between("c", "m"), [0.5, 0.9, 0.99], accuracy)
    per = merged.groupBy("repo").agg(F.count(F.lit(1)).alias("merged_prs"), q.alias("q"))
    return per.select("repo", "merged_prs", F.col("q")[0].alias("p50_hours"),
                      F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours"))


def approx_label_heavy_hitters(prs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Label ids with at least ``min_share`` of all (non-null id) label uses, with counts and shares."""
    uses = label_occurrences(prs).where(F.col("id").isNotNull()).select(F.col("id").alias("label_id"))
    counts = uses.groupBy("label_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("e")).first()["e"] or 0
    if total == 0:
        return counts.select("label_id", "est_count", F.lit(0.0).alias("share")).limit(0)
    out = counts.where(F.col("est_count") >= F.lit(min_share * total))
    return out.select("label_id", "est_count", (F.col("est_count") / F.lit(float(total))).alias("share"))
