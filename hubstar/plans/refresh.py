"""The daily update: merge new deliveries into the warehouse and publish the next dated snapshot.

Beside its three tables, each snapshot keeps the state that the next one
starts from, under ``<root>/<run_date>/state/``:

* ``pull_requests``, ``issues``: the winning copy of each record, whole, with
  where it came from, so that a later delivery is compared by the same order;
* ``labels``: the newest copy of each label and when it was seen;
* ``milestones``: the newest copy of each milestone.

Every one of them keeps a greatest row per id. Merging a delivery therefore
needs the state and the delivery alone, never the history before it, and
merging it again changes nothing. A refresh reads the state of one date and
writes only folders of another, so after a stop it can simply run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubstar import schemas
from hubstar.operators.difference import row_changes
from hubstar.plans import landing, warehouse
from hubstar.sinks import snapshot
from hubstar.sources.locations import check_location

State = dict[str, DataFrame]


def initial_state(prs: DataFrame, issues: DataFrame) -> State:
    """The state of a warehouse that holds the exported copies of PRs and issues."""
    return {
        "pull_requests": landing.current_rows(landing.export_candidates(prs, "pull_request"), "pull_request"),
        "issues": landing.current_rows(landing.export_candidates(issues, "issue"), "issue"),
        "labels": warehouse.newest_labels(warehouse.label_copies(prs)),
        "milestones": warehouse.dim_milestones_latest(prs),
    }


def merged_state(state: State, landed_prs: DataFrame, landed_issues: DataFrame) -> State:
    """``state`` with the landed records merged in; records without id are ignored.

    Repeated lines are settled among the landed records. With one copy per id
    on both sides, the large state is compared whole only where a line is
    merged again.
    """
    landed_prs, landed_issues = (df.where(F.col("id").isNotNull()) for df in (landed_prs, landed_issues))
    merged = lambda name, entity, landed: landing.current_rows(
        state[name].unionByName(landing.current_rows(landing.raw_candidates(landed, entity), entity)), entity)
    return {
        "pull_requests": merged("pull_requests", "pull_request", landed_prs),
        "issues": merged("issues", "issue", landed_issues),
        "labels": warehouse.newest_labels(state["labels"].unionByName(warehouse.label_copies(landed_prs))),
        "milestones": warehouse.newest_milestones(
            state["milestones"].unionByName(warehouse.milestone_occurrences(landed_prs))),
    }


def snapshot_tables(state: State) -> dict[str, DataFrame]:
    """The three published tables of a state."""
    return {
        "pr_issues": warehouse.fact_pr_issues(state["pull_requests"], state["issues"]),
        "labels": state["labels"].select(*schemas.LABEL_DIM_COLUMNS),
        "milestones": state["milestones"].select(*schemas.MILESTONE_DIM_COLUMNS),
    }


def _state_dir(root: str, run_date: str, name: str) -> str:
    return f"{snapshot.table_dir(root, run_date, 'state')}/{name}"


def read_state(spark: SparkSession, root: str, run_date: str) -> State:
    """The state kept beside a snapshot."""
    names = ("pull_requests", "issues", "labels", "milestones")
    return {name: spark.read.parquet(_state_dir(root, run_date, name)) for name in names}


def _publish(state: State, root: str, run_date: str) -> DataFrame:
    """Write a state, then the snapshot that follows from it; rows per table."""
    for name, df in state.items():
        df.write.mode("overwrite").parquet(_state_dir(root, run_date, name))
    spark = state["labels"].sparkSession
    return snapshot.republish_snapshot(snapshot_tables(read_state(spark, root, run_date)), root, run_date)


def start_warehouse(prs: DataFrame, issues: DataFrame, root: str, run_date: str | dt.date) -> DataFrame:
    """Publish the first snapshot, one current copy per record, from the exports; rows per table."""
    check_location(root)
    return _publish(initial_state(prs, issues), root, snapshot.check_run_date(run_date))


def refresh_warehouse(raw: DataFrame, root: str, base_date: str | dt.date, run_date: str | dt.date) -> DataFrame:
    """Publish the snapshot of ``run_date``: that of ``base_date`` with the raw deliveries merged in.

    Returns table_name, rows, added and removed per table, whole rows against
    the base, which stays as it is and must be complete. Landed records and
    the lines set aside with their reasons are kept under
    ``<root>/<run_date>/landed/``.
    """
    check_location(root)
    base_date, run_date = snapshot.check_run_date(base_date), snapshot.check_run_date(run_date)
    if run_date <= base_date:
        raise ValueError(f"run_date {run_date} must be later than the base snapshot of {base_date}")
    spark = raw.sparkSession
    base = snapshot.read_snapshot(spark, root, base_date, require_complete=True)
    landed_dir = snapshot.table_dir(root, run_date, "landed")
    landing.land_raw_exports(raw, landed_dir)
    landed = landing.read_landed(spark, landed_dir)
    _publish(merged_state(read_state(spark, root, base_date), landed["pull_requests"], landed["issues"]), root, run_date)
    new = snapshot.read_snapshot(spark, root, run_date, require_complete=True)
    changes = [row_changes(base[name], new[name]).select(F.lit(name).alias("table_name"), "rows", "added", "removed")
               for name in snapshot.TABLE_NAMES]
    return reduce(DataFrame.unionByName, changes)
