"""Current state: one row per PR or issue id from its most recently updated export copy.

The latest copy is the one with the greatest parsed ``updated_at``
(unparseable lowest), ties going to the greater row compared column by column
in table order. Selection is a partial-aggregating ``max`` over a struct (see
``hubstar.operators.latest``), so ids with many copies are reduced on the map
side. Most analytics in ``hubstar.plans.activity`` start from these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar.functions.timestamps import parse_utc
from hubstar.functions.urls import repo_of
from hubstar.operators.latest import latest_rows, latest_values
from hubstar.plans import sqltext as sq

def latest_copies(df: DataFrame) -> DataFrame:
    """The full latest row per id (all columns of the export)."""
    return latest_rows(df, "id", [parse_utc("updated_at")])


def latest_facts(df: DataFrame, **facts: Column) -> DataFrame:
    """(id, *facts) of the latest copy per id. Only the columns that the facts need are read, unless copies tie."""
    return latest_values(df, "id", parse_utc("updated_at"), facts)


def pr_facts() -> dict[str, Column]:
    """What the current view shows of a PR beside its id: repo, author, parsed times, label ids and milestone key."""
    return {
        "repo": repo_of("url"), **{c: F.col(c) for c in ("number", "url", "state", "title")},
        "author_login": F.col("user.login"),
        **{c: parse_utc(c) for c in ("created_at", "updated_at", "closed_at", "merged_at")},
        "merged": F.col("merged"), "draft": F.col("draft"), "label_ids": F.col("labels.id"),
        "milestone_id": F.col("milestone.id"), "additions": F.col("additions"), "deletions": F.col("deletions"),
    }


def pr_state(latest: DataFrame) -> DataFrame:
    """Shape latest PR rows: repo, author, parsed times, label ids and milestone key."""
    return latest.select("id", *(c.alias(name) for name, c in pr_facts().items()))


def latest_pull_requests(prs: DataFrame) -> DataFrame:
    """The current state of every PR."""
    return latest_facts(prs, **pr_facts())


def issue_facts() -> dict[str, Column]:
    """What the current view shows of an issue beside its id."""
    return {
        "repo": repo_of("url"), **{c: F.col(c) for c in ("number", "url", "title", "state", "state_reason")},
        "author_login": F.col("user.login"), **{c: parse_utc(c) for c in ("created_at", "updated_at", "closed_at")},
        "is_pull_request": F.col("pull_request").isNotNull(), "pull_request_url": F.col("pull_request.url"),
        "label_ids": F.col("labels.id"), "milestone_id": F.col("milestone.id"),
    }


def latest_issues(issues: DataFrame) -> DataFrame:
    """The current state of every issue: repo, author, parsed times, PR link, label ids, milestone key."""
    return latest_facts(issues, **issue_facts())


def as_instant(value: str | dt.datetime | Column) -> Column:
    """A UTC instant from an ISO text ('...Z'), an aware datetime, or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return parse_utc(F.lit(value))


def snapshot_as_of(prs: DataFrame, as_of: str | dt.datetime | Column) -> DataFrame:
    """Every PR as known at ``as_of``: the latest copy among those updated up to then."""
    known = prs.where(parse_utc("updated_at") <= as_instant(as_of))
    return latest_pull_requests(known)


def unlabelled_pull_requests(prs: DataFrame) -> DataFrame:
    """PRs whose latest copy has a null or empty label array (they vanish from the fact)."""
    labelled = F.coalesce(F.size("labels") > 0, F.lit(False))
    latest = latest_facts(prs, repo=repo_of("url"), number=F.col("number"), labels_null=F.col("labels").isNull(),
                          labelled=labelled).where("NOT labelled").drop("labelled")
    ever = prs.groupBy(F.col("id").alias("__id")).agg(F.max(labelled).alias("ever_labelled"))
    return latest.join(ever, F.col("id").eqNullSafe(F.col("__id"))).drop("__id")


LATEST_PULL_REQUESTS_SQL = f"""
SELECT id, {sq.repo('url')} AS repo, number, url, state, title, "user".login AS author_login,
  {sq.ts('created_at')} AS created_at, {sq.ts('updated_at')} AS updated_at,
  {sq.ts('closed_at')} AS closed_at, {sq.ts('merged_at')} AS merged_at, merged, draft,
  list_transform(labels, lambda x: x.id) AS label_ids, milestone.id AS milestone_id, additions, deletions
FROM {sq.latest_prs()}
"""

LATEST_ISSUES_SQL = f"""
SELECT id, {sq.repo('url')} AS repo, number, url, title, state, state_reason,
  "user".login AS author_login, {sq.ts('created_at')} AS created_at,
  {sq.ts('updated_at')} AS updated_at, {sq.ts('closed_at')} AS closed_at,
  pull_request IS NOT NULL AS is_pull_request, pull_request.url AS pull_request_url,
  list_transform(labels, lambda x: x.id) AS label_ids, milestone.id AS milestone_id
FROM {sq.latest_issues()}
"""

UNLABELLED_PULL_REQUESTS_SQL = f"""
WITH l AS {sq.latest_prs()},
ever AS (SELECT id, bool_or(coalesce(len(labels) > 0, false)) AS ever_labelled
         FROM pull_requests GROUP BY id)
SELECT l.id, {sq.repo('l.url')} AS repo, l.number, l.labels IS NULL AS labels_null, ever.ever_labelled
FROM l JOIN ever USING (id)
WHERE l.labels IS NULL OR len(l.labels) = 0
"""
