"""Snapshots of past dates: what the batch job would have published from the copies exported up to each date.

The PR and issue exports are read and joined once, whatever the number of
dates. Every row of the result carries the days on which it belongs to a
snapshot, and each date's tables are filters over that one table:

* a PR row beside an issue row stands from the day on which both were there;
* a PR row without issue columns stands from its own day until the day of the
  first issue row that links to it;
* a label or milestone row stands from the first day on which a PR carried it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar import schemas
from hubstar.functions.timestamps import parse_utc, utc_date_of_timestamp
from hubstar.plans import warehouse
from hubstar.session import materialize, working_tables
from hubstar.sinks import snapshot
from hubstar.sources.locations import check_location


def _day(text: str) -> Column:
    """The UTC date of a text timestamp, null if it is none."""
    return utc_date_of_timestamp(parse_utc(text))


def dated_fact(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """The fact's rows before labels are unnested, each with first_day and until_day (excluded; null: it stays)."""
    left = warehouse.pr_rows(prs).withColumn("first_day", _day("pr_updated_at")).where(F.col("first_day").isNotNull())
    right = warehouse.prepared_issues(issues).withColumn("issue_day", _day("issue_updated_at")).where(
        F.col("issue_day").isNotNull() & F.col("issue_pull_request_url").isNotNull())
    together = left.join(right, left["pr_url"] == right["issue_pull_request_url"]).withColumn(
        "first_day", F.greatest("first_day", "issue_day")).drop("issue_day")
    linked = right.groupBy(F.col("issue_pull_request_url").alias("link")).agg(F.min("issue_day").alias("until_day"))
    alone = left.join(linked, left["pr_url"] == linked["link"], "left").drop("link").where(
        F.col("until_day").isNull() | (F.col("first_day") < F.col("until_day")))
    return alone.unionByName(together, allowMissingColumns=True)


def _dated_dimension(rows: DataFrame) -> DataFrame:
    """Distinct rows with an id, and the first day of each."""
    rows = rows.where(F.col("id").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy(*(c for c in rows.columns if c != "day")).agg(F.min("day").alias("first_day"))


def dated_labels(prs: DataFrame) -> DataFrame:
    """The label dimension's rows with the first day on which a PR carried them."""
    rows = prs.select(_day("updated_at").alias("day"), F.explode("labels").alias("label"))
    return _dated_dimension(rows.select("day", *(F.col(f"label.`{c}`").alias(c) for c in schemas.LABEL_DIM_COLUMNS)))


def dated_milestones(prs: DataFrame) -> DataFrame:
    """The milestone dimension's rows with the first day on which a PR carried them."""
    return _dated_dimension(prs.select(_day("updated_at").alias("day"), *(
        F.col(f"milestone.`{c}`").alias(c) for c in schemas.MILESTONE_DIM_COLUMNS)))


def year_ends(prs: DataFrame) -> list[dt.date]:
    """31 December of every UTC year in which a PR copy was updated."""
    years = prs.select(F.year(_day("updated_at")).alias("year")).where(F.col("year").isNotNull()).distinct()
    return sorted(dt.date(row["year"], 12, 31) for row in years.collect())


def backfill_snapshots(prs: DataFrame, issues: DataFrame, root: str,
                       run_dates: Iterable[str | dt.date] | None = None) -> DataFrame:
    """Publish the snapshots of ``run_dates`` (by default ``year_ends``) under ``root``; rows per run_date and table_name.

    Each holds what the batch job makes of all copies updated on or before its
    date; copies without a valid time are left out. A date's tables are
    replaced whole and then marked complete, so running again after a stop
    leaves one copy of each.
    """
    check_location(root)
    dates = [snapshot.check_run_date(d) for d in (year_ends(prs) if run_dates is None else run_dates)]
    written = []
    with working_tables(prs.sparkSession):
        fact = materialize(dated_fact(prs, issues), "dated-fact")
        labels = materialize(dated_labels(prs), "dated-labels")
        milestones = materialize(dated_milestones(prs), "dated-milestones")
        for date in sorted(set(dates)):
            day = F.lit(dt.date.fromisoformat(date))
            here = F.col("first_day") <= day
            tables = {
                "pr_issues": warehouse.unnest_labels(
                    fact.where(here & (F.col("until_day").isNull() | (F.col("until_day") > day))).drop("first_day", "until_day")),
                "labels": labels.where(here).select(*schemas.LABEL_DIM_COLUMNS),
                "milestones": milestones.where(here).select(*schemas.MILESTONE_DIM_COLUMNS),
            }
            counts = snapshot.republish_snapshot(tables, root, date).collect()  # one row a table
            written += [(dt.date.fromisoformat(date), row["table_name"], row["rows"]) for row in counts]
    return prs.sparkSession.createDataFrame(written, "run_date date, table_name string, rows bigint")
