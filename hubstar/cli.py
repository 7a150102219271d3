"""Command-line entry points for spark-submit.

    zip -r hubstar.zip hubstar
    spark-submit --py-files hubstar.zip hubstar/cli.py build-warehouse \\
        --pull-requests s3a://bucket/raw/pull_requests/ --issues s3a://bucket/raw/issues/ \\
        --format json --layout lines --root s3a://bucket/output --run-date 2026-10-01

``build-warehouse`` publishes pr_issues, labels and milestones under
``<root>/<run_date>/``; ``--mode overwrite`` republishes the date and marks it
complete. ``start-warehouse`` publishes the first snapshot of a warehouse that
``refresh-warehouse`` then brings up to date, each day from the last complete
one and the raw lines delivered since. ``backfill`` publishes the snapshots of
past dates. ``land-raw`` lands raw JSON lines as typed Parquet per entity plus
a quarantine table.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hubstar.plans import backfill, landing, publish, refresh
from hubstar.session import build_session
from hubstar.sources.exports import read_issues, read_pull_requests, read_raw_exports
from hubstar.sources.locations import check_location


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hubstar")
    sub = p.add_subparsers(dest="command", required=True)
    today = dt.date.today().isoformat()

    exports = argparse.ArgumentParser(add_help=False)
    exports.add_argument("--pull-requests", required=True)
    exports.add_argument("--issues", required=True)
    exports.add_argument("--format", choices=["parquet", "json"], default="parquet")
    exports.add_argument("--layout", choices=["documents", "lines"])
    exports.add_argument("--root", required=True)

    b = sub.add_parser("build-warehouse", parents=[exports], help="publish the fact and dimension tables")
    b.add_argument("--run-date", default=today)
    b.add_argument("--mode", choices=["append", "overwrite"], default="append")
    s = sub.add_parser("start-warehouse", parents=[exports], help="publish the first snapshot to refresh from")
    s.add_argument("--run-date", default=today)
    f = sub.add_parser("backfill", parents=[exports], help="publish the snapshots of past dates")
    f.add_argument("--run-dates", nargs="*", help="by default the end of every year with updates")
    u = sub.add_parser("refresh-warehouse", help="merge raw deliveries into the next snapshot")
    u.add_argument("--raw", required=True)
    u.add_argument("--root", required=True)
    u.add_argument("--base-date", required=True)
    u.add_argument("--run-date", default=today)
    r = sub.add_parser("land-raw", help="land raw JSON lines as typed Parquet")
    r.add_argument("--raw", required=True)
    r.add_argument("--out", required=True)
    return p


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "refresh-warehouse":
        return refresh.refresh_warehouse(read_raw_exports(spark, args.raw), args.root, args.base_date, args.run_date)
    if args.command == "land-raw":
        return landing.land_raw_exports(read_raw_exports(spark, args.raw), args.out)
    prs = read_pull_requests(spark, args.pull_requests, args.format, args.layout)
    issues = read_issues(spark, args.issues, args.format, args.layout)
    if args.command == "start-warehouse":
        return refresh.start_warehouse(prs, issues, args.root, args.run_date)
    if args.command == "backfill":
        return backfill.backfill_snapshots(prs, issues, args.root, args.run_dates)
    if args.mode == "overwrite":
        return publish.republish_snapshot(prs, issues, args.root, args.run_date)
    return publish.build_warehouse(prs, issues, args.root, args.run_date)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    for name in ("pull_requests", "issues", "raw", "root", "out"):
        if hasattr(args, name):
            check_location(getattr(args, name))
    _run(build_session(f"hubstar-{args.command}"), args).show(100, truncate=False)


if __name__ == "__main__":
    main()
