"""The relational warehouse: one table per entity and one per link between them.

The fact table repeats a PR's measures for each of its labels and issues, so
they cannot be summed there. Here every record has one row, and link tables
with distinct pairs of ids join them:

    pull_requests, issues, users, repositories, labels, milestones
    pull_request_labels, issue_labels, pull_request_assignees, issue_assignees,
    pull_request_reviewers, pull_request_issues

Entities hold everything that any copy has ever shown, links only what the
latest copies show, so an id in a link always has its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar.functions.timestamps import parse_utc
from hubstar.operators.latest import latest_per_key
from hubstar.plans import warehouse
from hubstar.plans.current import issue_facts, latest_facts, pr_facts
from hubstar.session import materialize, working_tables
from hubstar.sinks import snapshot
from hubstar.sources.locations import check_location

USER_COLUMNS = ["id", "login", "type", "site_admin", "html_url"]

#: Where a PR or issue shows one user, and where several.
ONE_USER, USERS = ("user", "assignee", "milestone.creator"), ("assignees",)
PR_ONE_USER, PR_USERS = ("head.user", "head.repo.owner", "base.user", "base.repo.owner"), ("requested_reviewers",)

REPOSITORY_COLUMNS = {"id": "id", "full_name": "full_name", "owner_id": "owner.id", "language": "language",
                      "license": "license.spdx_id", "default_branch": "default_branch", "visibility": "visibility",
                      "fork": "fork", "topics": "topics"}


def _seen(**fields: Column) -> Column:
    """What a row shows of a user or repository, and when."""
    return F.struct(parse_utc("updated_at").alias("seen_at"), *(c.alias(name) for name, c in fields.items()))


def _shown(df: DataFrame, structs: Column) -> DataFrame:
    """Every struct with an id in the rows of ``df``, flat."""
    return df.select(F.explode(structs).alias("x")).select("x.*").where(F.col("id").isNotNull())


def _users(one: tuple[str, ...], several: tuple[str, ...]) -> Column:
    """All users that a row shows, with the fields of the dimension alone."""
    narrow = lambda x: _seen(**{c: x[c] for c in USER_COLUMNS})
    lists = [F.coalesce(F.transform(c, narrow), F.array()) for c in several]
    return F.concat(F.array(*(narrow(F.col(c)) for c in one)), *lists)


def dim_users(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per user id on any PR or issue row: the last seen copy, and how many PRs and plain issues they opened.

    Copies seen at the same time are decided by login, type, site_admin and
    html_url, the greatest first.
    """
    copies = _shown(prs, _users(ONE_USER + PR_ONE_USER, USERS + PR_USERS)).unionByName(
        _shown(issues, _users(ONE_USER, USERS)))
    newest = latest_per_key(copies, "id", [F.col("seen_at")], tie_columns=USER_COLUMNS[1:]).drop("seen_at")
    opened = lambda df, name: df.groupBy(F.col("user.id").alias("id")).agg(F.countDistinct(df["id"]).alias(name))
    out = newest.join(opened(prs, "authored_prs"), "id", "left").join(
        opened(issues.where(F.col("pull_request").isNull()), "authored_issues"), "id", "left")
    return out.select(*USER_COLUMNS, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("authored_prs", "authored_issues")))


def dim_repositories(prs: DataFrame) -> DataFrame:
    """One row per repository id at the base or head of any PR row: the last seen copy.

    Copies seen at the same time are decided by the columns in their order.
    """
    narrow = lambda side: _seen(**{c: F.col(f"{side}.repo.{path}") for c, path in REPOSITORY_COLUMNS.items()})
    columns = list(REPOSITORY_COLUMNS)
    copies = _shown(prs, F.array(narrow("base"), narrow("head")))
    return latest_per_key(copies, "id", [F.col("seen_at")], tie_columns=columns[1:]).select(*columns)


def _links(records: DataFrame, ids: str, left: str, right: str) -> DataFrame:
    """Distinct pairs of a record's id and the non-null ids in one of its arrays."""
    pairs = records.where(F.col("id").isNotNull()).select(F.col("id").alias(left), F.explode(F.array_distinct(ids)).alias(right))
    return pairs.where(F.col(right).isNotNull())


def relational_tables(prs: DataFrame, issues: DataFrame) -> dict[str, DataFrame]:
    """The twelve tables. The latest copies behind most of them are written once and read from there:
    where copies tie, choosing one compares whole records."""
    pr = latest_facts(prs, **pr_facts(), author_id=F.col("user.id"), repository_id=F.col("base.repo.id"),
                      assignee_ids=F.col("assignees.id"), reviewer_ids=F.col("requested_reviewers.id"))
    issue = latest_facts(issues, **issue_facts(), author_id=F.col("user.id"), assignee_ids=F.col("assignees.id"))
    pr, issue = materialize(pr, "latest-pull-requests"), materialize(issue, "latest-issues")
    linked = issue.select(F.col("id").alias("issue_id"), F.col("pull_request_url").alias("url")).where("issue_id IS NOT NULL")
    pr_issues = pr.select(F.col("id").alias("pull_request_id"), "url").where("pull_request_id IS NOT NULL").join(linked, "url")
    return {
        "pull_requests": pr.drop("label_ids", "assignee_ids", "reviewer_ids"),
        "issues": issue.drop("label_ids", "assignee_ids"),
        "users": dim_users(prs, issues),
        "repositories": dim_repositories(prs),
        "labels": warehouse.newest_labels(
            warehouse.label_copies(prs).unionByName(warehouse.label_copies(issues))).drop("seen_at"),
        "milestones": warehouse.newest_milestones(
            warehouse.milestone_occurrences(prs).unionByName(warehouse.milestone_occurrences(issues))),
        "pull_request_labels": _links(pr, "label_ids", "pull_request_id", "label_id"),
        "issue_labels": _links(issue, "label_ids", "issue_id", "label_id"),
        "pull_request_assignees": _links(pr, "assignee_ids", "pull_request_id", "user_id"),
        "issue_assignees": _links(issue, "assignee_ids", "issue_id", "user_id"),
        "pull_request_reviewers": _links(pr, "reviewer_ids", "pull_request_id", "user_id"),
        "pull_request_issues": pr_issues.select("pull_request_id", "issue_id").distinct(),
    }


def build_relational_warehouse(prs: DataFrame, issues: DataFrame, root: str, run_date: str | dt.date) -> DataFrame:
    """Write the twelve tables under ``<root>/<run_date>/``, replacing those of an earlier run; rows per table."""
    check_location(root)
    run_date = snapshot.check_run_date(run_date)
    with working_tables(prs.sparkSession):
        return snapshot.publish_snapshot(relational_tables(prs, issues), root, run_date, mode="overwrite")
