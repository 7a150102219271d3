"""Publishing the warehouse as dated Parquet snapshots.

Layout: ``<root>/<run_date>/pr_issues``, ``.../labels``, ``.../milestones``.

* ``publish_snapshot`` appends by default (a second run with the same date
  doubles every table; downstream loaders rely on append semantics) and reports the
  rows each write added, measured by an ``Observation`` during the write
  itself rather than by a second pass.
* ``republish_snapshot`` overwrites the date's three directories and writes a
  completion marker after the last one. The marker is a hidden folder inside
  the first table directory, so the overwrite of that table -- the first step
  of any rerun -- removes it before anything else changes; a reader that
  requires the marker never sees a partial or doubled snapshot, and a rerun
  after a stop converges to one copy of each table. Other dates are never
  touched. ``publish_snapshot`` empties the marker before it writes to the date.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hubstar.sources.locations import check_location

TABLE_NAMES = ("pr_issues", "labels", "milestones")
MARKER = "_snapshot_complete"
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def check_run_date(run_date: str | dt.date) -> str:
    """``run_date`` as YYYY-MM-DD text; rejects anything else before any work."""
    if isinstance(run_date, dt.date):
        return run_date.strftime("%Y-%m-%d")
    if not isinstance(run_date, str) or not _DATE.match(run_date):
        raise ValueError(f"run_date must be YYYY-MM-DD, got {run_date!r}")
    dt.date.fromisoformat(run_date)
    return run_date


def table_dir(root: str, run_date: str, table: str) -> str:
    return f"{root.rstrip('/')}/{run_date}/{table}"


def marker_dir(root: str, run_date: str) -> str:
    return f"{table_dir(root, run_date, TABLE_NAMES[0])}/{MARKER}"


def write_parquet(df: DataFrame, uri: str, mode: str = "append") -> int:
    """Write ``df`` as Parquet and return the number of rows this write produced."""
    check_location(uri)
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(uri)
    return int(obs.get.get("rows", 0))


def _result(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def publish_snapshot(tables: dict[str, DataFrame], root: str, run_date: str | dt.date,
                     mode: str = "append") -> DataFrame:
    """Write each of ``tables`` to ``<root>/<run_date>/<name>``; one (table_name, rows) row each."""
    check_location(root)
    run_date = check_run_date(run_date)
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    spark = next(iter(tables.values())).sparkSession
    if is_complete(spark, root, run_date):
        _mark(spark, root, run_date, [])
    counts = [(name, write_parquet(df, table_dir(root, run_date, name), mode))
              for name, df in tables.items()]
    return _result(spark, counts)


def republish_snapshot(tables: dict[str, DataFrame], root: str, run_date: str | dt.date) -> DataFrame:
    """Overwrite one date's tables, then mark the snapshot complete; counts are read back."""
    check_location(root)
    run_date = check_run_date(run_date)
    names = list(tables)
    if names[0] != TABLE_NAMES[0]:
        raise ValueError(f"the first table must be {TABLE_NAMES[0]!r}, which carries the marker")
    spark = tables[names[0]].sparkSession
    for name in names:
        tables[name].write.mode("overwrite").parquet(table_dir(root, run_date, name))
    counts = [(name, spark.read.parquet(table_dir(root, run_date, name)).count()) for name in names]
    _mark(spark, root, run_date, counts)
    return _result(spark, counts)


def _mark(spark: SparkSession, root: str, run_date: str, counts: list[tuple[str, int]]) -> None:
    """Write the completion marker: the tables with their rows, or nothing if the snapshot is not complete."""
    marker = spark.createDataFrame([(run_date, name, n) for name, n in counts],
                                   "run_date string, table_name string, rows bigint")
    marker.coalesce(1).write.mode("overwrite").json(marker_dir(root, run_date))


def is_complete(spark: SparkSession, root: str, run_date: str) -> bool:
    """Whether the date's snapshot carries a completion marker that no later write has emptied."""
    try:
        rows = spark.read.schema("run_date string, table_name string, rows bigint").json(
            marker_dir(root, run_date)).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return bool(rows)


def read_snapshot(spark: SparkSession, root: str, run_date: str,
                  require_complete: bool = False) -> dict[str, DataFrame]:
    """The three tables of one snapshot date, optionally only when it is marked complete."""
    run_date = check_run_date(run_date)
    if require_complete and not is_complete(spark, root, run_date):
        raise ValueError(f"snapshot {run_date} under {root} is not marked complete")
    return {name: spark.read.parquet(table_dir(root, run_date, name)) for name in TABLE_NAMES}


def register_views(spark: SparkSession, root: str, run_date: str,
                   require_complete: bool = False) -> list[str]:
    """Register a snapshot's tables as temporary views pr_issues, labels, milestones."""
    for name, df in read_snapshot(spark, root, run_date, require_complete).items():
        df.createOrReplaceTempView(name)
    return list(TABLE_NAMES)
