"""How labels, reviews and contributors develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubstar.functions.timestamps import hours_between, month_start, parse_utc, utc_date_of_text
from hubstar.functions.urls import repo_of
from hubstar.operators.ranks import medians
from hubstar.plans.current import latest_facts
from hubstar.session import materialize


def label_usage_by_month(prs: DataFrame) -> DataFrame:
    """Current PRs per label id and UTC month of creation. A label counts once per PR; renamed ones count together."""
    latest = latest_facts(prs, month=month_start(utc_date_of_text("created_at")), label_ids=F.array_distinct("labels.id"))
    uses = latest.where(F.col("month").isNotNull()).select("month", F.explode("label_ids").alias("label_id"))
    return uses.where(F.col("label_id").isNotNull()).groupBy("label_id", "month").agg(F.count(F.lit(1)).alias("prs"))


def repo_review_latency(prs: DataFrame) -> DataFrame:
    """Per repository, PRs with a review request and the exact median of hours from opening to the first one seen.

    The first request is the earliest update of any copy that names a reviewer or team.
    """
    asks = lambda c: F.coalesce(F.exists(c, lambda x: x.isNotNull()), F.lit(False))
    asked = prs.where(asks("requested_reviewers") | asks("requested_teams")).groupBy("id").agg(
        F.min(parse_utc("updated_at")).alias("asked")).where(F.col("asked").isNotNull())
    opened = latest_facts(prs, repo=repo_of("url"), opened=parse_utc("created_at")).where("opened IS NOT NULL AND repo IS NOT NULL")
    hours = materialize(opened.join(asked, "id").select("repo", hours_between("opened", "asked").alias("hours")), "review-hours")
    counts = hours.groupBy("repo").agg(F.count(F.lit(1)).alias("prs"))
    return counts.join(medians(hours, "repo", "hours", "median_hours"), "repo").select("repo", "prs", "median_hours")


def contributor_retention(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Per month of first contribution, the authors who opened a PR or issue so many months later, and their share.

    An author's months are gathered in one row, which the calendar bounds.
    """
    month = month_start(utc_date_of_text("created_at")).alias("month")
    rows = [df.select(F.col("user.id").alias("author"), month) for df in (prs, issues)]
    active = rows[0].union(rows[1]).where("author IS NOT NULL AND month IS NOT NULL")
    authors = active.groupBy("author").agg(F.collect_set("month").alias("months"))
    index = lambda d: F.year(d) * 12 + F.month(d)
    later = authors.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = later.groupBy("cohort", (index("month") - index("cohort")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("authors"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("authors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("authors") / size)
