"""Fixed data-quality checks on the PR and issue inputs and the dimension keys.

Metrics follow the size, completeness and uniqueness checks of Schelter et
al., "Automating Large-Scale Data Quality Verification" (PVLDB 2018), written
as plain aggregates: each check is one small aggregate plan, and all of them
run together as a single union, one result row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar.functions.timestamps import parse_utc
from hubstar.plans.warehouse import dim_labels, dim_milestones

# Checks that pass when their value is above zero; every other check passes at zero.
POSITIVE_CHECKS = ("pr_rows", "issue_rows")


def _row(check: str, value: Column) -> list[Column]:
    return [F.lit(check).alias("check"), value.cast("bigint").alias("value")]


def _table_checks(df: DataFrame, prefix: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Row count, null ids, duplicate rows and duplicate ids -- plus ``extra`` per-row counts -- in one scan.

    Grouping by a row fingerprint first gives each distinct row with its
    multiplicity; one aggregate over those groups yields every count. The
    fingerprint is the SHA-256 of the row's JSON form (field names make null
    positions explicit), so the shuffle carries 32-byte keys instead of whole
    records with their bodies. ``extra`` maps a check name to a per-row count
    that is summed over all rows.
    """
    extra = extra or {}
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256)
    groups = df.groupBy(fingerprint.alias("__row"), F.col("id")).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(k) for k, v in extra.items()])
    counts = groups.agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("__n"))), F.lit(0)).alias("null_id"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("__n"))), F.lit(0)).alias("nonnull_ids"),
        F.countDistinct("id").alias("distinct_ids"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in extra],
    )
    return counts.select(F.explode(F.array(
        F.struct(*_row(f"{prefix}_rows", F.coalesce(F.col("rows"), F.lit(0)))),
        F.struct(*_row(f"{prefix}_null_id", F.col("null_id"))),
        F.struct(*_row(f"{prefix}_duplicate_rows", F.col("rows") - F.col("distinct_rows"))),
        F.struct(*_row(f"{prefix}_duplicate_ids", F.col("nonnull_ids") - F.col("distinct_ids"))),
        *[F.struct(*_row(k, F.col(k))) for k in extra],
    )).alias("c")).select("c.*")


def _conflicts(dim: DataFrame, check: str) -> DataFrame:
    ids = dim.groupBy("id").count().where(F.col("count") > 1)
    return ids.agg(*_row(check, F.count(F.lit(1))))


def quality_report(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per check: check, value (a count) and passed."""
    def bad(c: str, optional: bool) -> Column:
        invalid = parse_utc(c).isNull()
        return (F.col(c).isNotNull() & invalid) if optional else invalid

    bad_ts = (bad("created_at", False) | bad("updated_at", False)
              | bad("closed_at", True) | bad("merged_at", True)).cast("long")
    null_label_ids = F.size(F.filter(F.coalesce(F.col("labels"), F.array()),
                                     lambda lab: lab["id"].isNull())).cast("long")
    pr_checks = _table_checks(prs, "pr", {"label_null_id": null_label_ids, "pr_bad_timestamp": bad_ts})
    pr_urls = prs.select(F.col("url").alias("pr_url")).distinct()
    links = issues.select(F.col("pull_request.url").alias("link")).where(F.col("link").isNotNull())
    unmatched = links.join(pr_urls, links["link"] == pr_urls["pr_url"], "left_anti").agg(
        *_row("issue_link_unmatched", F.count(F.lit(1))))
    parts = [
        pr_checks, _table_checks(issues, "issue"),
        _conflicts(dim_labels(prs), "label_id_conflicts"),
        _conflicts(dim_milestones(prs), "milestone_id_conflicts"),
        unmatched,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    passed = F.when(F.col("check").isin(*POSITIVE_CHECKS), F.col("value") > 0).otherwise(
        F.col("value") == 0)
    return out.select("check", "value", passed.alias("passed"))
