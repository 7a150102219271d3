"""The batch job: build the fact and dimensions and publish them as a dated snapshot.

``build_warehouse`` is the whole job: read PR and issue exports with their
declared schemas, build ``pr_issues`` (the fact), ``labels`` and
``milestones``, and write them under ``<root>/<run_date>/``. The three plans
share the PR scan; with Parquet input each plan reads only the columns it
needs, so no input is cached.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubstar.plans.landing import land_raw_exports, read_landed
from hubstar.plans.warehouse import dim_labels, dim_milestones, fact_pr_issues
from hubstar.sinks import snapshot
from hubstar.sinks.catalog import write_catalog_tables, write_jdbc
from hubstar.sources.locations import check_location


def warehouse_tables(prs: DataFrame, issues: DataFrame) -> dict[str, DataFrame]:
    """The three published tables, in publishing order."""
    return {
        "pr_issues": fact_pr_issues(prs, issues),
        "labels": dim_labels(prs),
        "milestones": dim_milestones(prs),
    }


def build_warehouse(prs: DataFrame, issues: DataFrame, root: str, run_date: str | dt.date,
                    mode: str = "append") -> DataFrame:
    """Publish the warehouse for ``run_date`` under ``root``; rows written per table."""
    check_location(root)
    run_date = snapshot.check_run_date(run_date)
    return snapshot.publish_snapshot(warehouse_tables(prs, issues), root, run_date, mode)


def build_warehouse_from_raw(raw: DataFrame, landed: str, root: str, run_date: str | dt.date,
                             mode: str = "append") -> DataFrame:
    """The whole job from raw lines: land them under ``landed`` and publish the warehouse of the landed records.

    Returns the rows written per table, and the lines set aside as 'quarantine'.
    """
    check_location(landed)
    land_raw_exports(raw, landed)
    tables = read_landed(raw.sparkSession, landed)
    written = build_warehouse(tables["pull_requests"], tables["issues"], root, run_date, mode)
    return written.unionByName(tables["quarantine"].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("quarantine").alias("table_name"), "rows"))


def republish_snapshot(prs: DataFrame, issues: DataFrame, root: str, run_date: str | dt.date) -> DataFrame:
    """Rewrite one date's snapshot so each table holds one copy, then mark it complete."""
    check_location(root)
    run_date = snapshot.check_run_date(run_date)
    return snapshot.republish_snapshot(warehouse_tables(prs, issues), root, run_date)


def register_catalog_tables(prs: DataFrame, issues: DataFrame, database: str,
                            location: str | None = None) -> DataFrame:
    """Append the fact and dimensions to catalog tables pr_issues, labels, milestones."""
    return write_catalog_tables(prs.sparkSession, warehouse_tables(prs, issues), database, location)


def export_to_warehouse_db(prs: DataFrame, issues: DataFrame, url: str, prefix: str = "",
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Append the fact and dimensions to tables of a JDBC database."""
    return write_jdbc(warehouse_tables(prs, issues), url, prefix, properties)


LABEL_QUESTION_SQL = """
SELECT l.name AS label_name, f.pr_state, COUNT(DISTINCT f.pr_id) AS prs
FROM pr_issues f JOIN labels l ON f.pr_label_id = l.id
GROUP BY l.name, f.pr_state
"""


def snapshot_label_question(spark: SparkSession, root: str, run_date: str,
                            require_complete: bool = False) -> DataFrame:
    """Register a snapshot's views and answer: distinct PRs per label name and PR state."""
    snapshot.register_views(spark, root, run_date, require_complete)
    return spark.sql(LABEL_QUESTION_SQL)


# The same question for DuckDB over the raw tables.
SNAPSHOT_LABEL_QUESTION_SQL = """
WITH f AS (
  SELECT p.id AS pr_id, p.state AS pr_state, UNNEST(list_transform(p.labels, lambda x: x.id)) AS pr_label_id
  FROM pull_requests p
),
l AS (SELECT DISTINCT l.* FROM (SELECT UNNEST(labels) AS l FROM pull_requests) WHERE l.id IS NOT NULL)
SELECT l.name AS label_name, f.pr_state, COUNT(DISTINCT f.pr_id) AS prs
FROM f JOIN l ON f.pr_label_id = l.id
GROUP BY l.name, f.pr_state
"""
