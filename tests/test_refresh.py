"""Daily refresh, snapshots of past dates, row differences and column profiles."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hubstar.operators.difference import row_changes
from hubstar.plans import backfill, landing, profile, publish, refresh, warehouse
from hubstar.sinks import snapshot
from tests.builders import issue, issues_frame, label, milestone, prs_frame, pull_request


def multiset(df) -> Counter:
    return Counter(map(repr, df.collect()))


def test_row_changes_respect_repeats(spark):
    rows = lambda data: spark.createDataFrame(data, "a int, b string, c array<string>")
    before = rows([(1, "x", None)] * 3 + [(2, None, []), (None, "é ", ["a"]), (None, None, None)])
    after = rows([(1, "x", None), (2, None, None), (None, "é", ["a"]), (None, None, None), (None, None, None)])
    assert tuple(row_changes(before, after).first()) == (5, 3, 4)
    assert tuple(row_changes(after, after.select("c", "b", "a")).first()) == (5, 0, 0)
    assert tuple(row_changes(before, before.limit(0)).first()) == (0, 0, 6)
    assert tuple(row_changes(before.limit(0), before.limit(0)).first()) == (0, 0, 0)
    with pytest.raises(ValueError):
        row_changes(before, after.drop("c"))


def test_refresh_equals_a_build_from_everything(spark, odd, tmp_path):
    prs, issues, raw = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("pull_requests", "issues", "raw_exports"))
    root = str(tmp_path)
    refresh.start_warehouse(prs, issues, root, "2026-10-01")
    base = {name: multiset(df) for name, df in snapshot.read_snapshot(spark, root, "2026-10-01").items()}
    assert base["pr_issues"] == multiset(warehouse.fact_pr_issues_latest(prs, issues))
    assert base["labels"] == multiset(warehouse.dim_labels_latest(prs))

    found = {r["table_name"]: r for r in refresh.refresh_warehouse(raw, root, "2026-10-01", "2026-10-02").collect()}

    landed = {e: landing.landed_records(landing.classify(raw), e) for e in ("pull_request", "issue")}
    current = {e: landing.current_rows(landing.upsert_candidates(exported, landed[e], e), e)
               for e, exported in (("pull_request", prs), ("issue", issues))}
    everything = prs.unionByName(landed["pull_request"].where("id IS NOT NULL").select(*prs.columns))
    want = {"pr_issues": multiset(warehouse.fact_pr_issues(current["pull_request"], current["issue"])),
            "labels": multiset(warehouse.dim_labels_latest(everything)),
            "milestones": multiset(warehouse.dim_milestones_latest(everything))}
    new = {name: multiset(df) for name, df in snapshot.read_snapshot(spark, root, "2026-10-02").items()}
    assert new == want
    for name, rows in want.items():
        assert (found[name]["rows"], found[name]["added"], found[name]["removed"]) == (
            rows.total(), (rows - base[name]).total(), (base[name] - rows).total())
    assert {name: multiset(df) for name, df in snapshot.read_snapshot(spark, root, "2026-10-01").items()} == base

    again = refresh.refresh_warehouse(raw, root, "2026-10-02", "2026-10-03").collect()
    assert [(r["added"], r["removed"]) for r in again] == [(0, 0)] * 3
    bad = spark.read.parquet(f"{root}/2026-10-02/landed/quarantine")
    assert multiset(bad) == multiset(landing.quarantined_lines(landing.classify(raw)))


def test_refresh_needs_a_complete_earlier_base(spark, tmp_path):
    prs = prs_frame(spark, [pull_request(1, [label(1, "bug")])])
    issues = issues_frame(spark, [issue(5, pr_id=1)])
    line = {"id": 2, "url": "u", "labels": [{"id": 1, "name": "Bug"}], "updated_at": "2025-01-01T00:00:00Z"}
    raw = spark.createDataFrame([("f", 1, "pull_request", dt.datetime(2025, 1, 2), json.dumps(line))],
                                "file_path string, line_no long, entity string, received_at timestamp, payload string")
    root = str(tmp_path)
    publish.build_warehouse(prs, issues, root, "2025-01-01")
    with pytest.raises(ValueError):
        refresh.refresh_warehouse(raw, root, "2025-01-01", "2025-01-02")
    refresh.start_warehouse(prs, issues, root, "2025-01-01")
    with pytest.raises(ValueError):
        refresh.refresh_warehouse(raw, root, "2025-01-01", "2025-01-01")
    got = refresh.refresh_warehouse(raw, root, "2025-01-01", "2025-01-02").collect()
    assert sorted(map(tuple, got)) == [("labels", 1, 1, 1), ("milestones", 0, 0, 0), ("pr_issues", 2, 1, 0)]


def test_a_merge_reads_the_large_state_whole_only_once(spark, tmp_path):
    line = {"id": 1, "url": "u", "labels": [{"id": 1, "name": "Bug"}], "updated_at": "2025-01-01T00:00:00Z"}
    sent = [("f", 1, "pull_request", dt.datetime(2025, 1, 2), json.dumps(line))]
    raw = spark.createDataFrame(sent * 2, "file_path string, line_no long, entity string, received_at timestamp, payload string")
    root, landed_dir = str(tmp_path / "w"), str(tmp_path / "landed")
    refresh.start_warehouse(prs_frame(spark, [pull_request(1, [], updated_at="2024-01-01T00:00:00Z"), pull_request(2, [])]),
                            issues_frame(spark, [issue(5, pr_id=1)]), root, "2025-01-01")
    landing.land_raw_exports(raw, landed_dir)
    landed = landing.read_landed(spark, landed_dir)
    merged = refresh.merged_state(refresh.read_state(spark, root, "2025-01-01"), landed["pull_requests"], landed["issues"])
    assert sorted((r["id"], r["source"]) for r in merged["pull_requests"].collect()) == [(1, "raw"), (2, "export")]
    plan = merged["pull_requests"]._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("2025-01-01/state/pull_requests") == 1


def tables_up_to(prs, issues, date: str) -> dict[str, Counter]:
    """The batch job's tables from the copies updated on or before a date."""
    known = lambda df: df.where(F.to_date(F.try_to_timestamp("updated_at")) <= F.lit(date))
    return {name: multiset(df) for name, df in publish.warehouse_tables(known(prs), known(issues)).items()}


def test_backfill_of_hand_made_copies(spark, tmp_path):
    at = lambda day: f"{day}T12:00:00Z"
    prs = prs_frame(spark, [
        pull_request(1, [label(1, "a"), label(2, "b")], milestone(1), at("2020-01-01")),
        pull_request(1, [label(1, "a")], milestone(1, 3), at("2022-01-01")), pull_request(2, [], updated_at=at("2021-01-01")),
        pull_request(3, [label(3, "c")], updated_at="0000-00-00T00:00:00Z")])
    issues = issues_frame(spark, [issue(7, 1, updated_at=at("2021-06-01")), issue(7, 1, updated_at=at("2021-06-01")),
                                  issue(8, 1, updated_at=at("2023-01-01")), issue(9, updated_at=at("2020-01-01"))])
    dates = ["2019-12-31", "2020-01-01", "2021-12-31", "2022-12-31", "2023-12-31"]
    rows = backfill.backfill_snapshots(prs, issues, str(tmp_path), dates).collect()
    assert [r["rows"] for r in rows if r["table_name"] == "pr_issues"] == [0, 2, 4, 6, 9]
    for date in dates:
        found = {name: multiset(df) for name, df in snapshot.read_snapshot(spark, str(tmp_path), date, True).items()}
        assert found == tables_up_to(prs, issues, date)


def test_backfill_of_year_ends(spark, odd, tmp_path):
    prs, issues = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("pull_requests", "issues"))
    stopped = publish.build_warehouse(prs, issues, str(tmp_path), "2022-12-31")  # left by a run that stopped
    assert stopped.count() == 3
    rows = backfill.backfill_snapshots(prs, issues, str(tmp_path)).collect()
    dates = sorted({r["run_date"] for r in rows})
    assert dates == backfill.year_ends(prs) and all((d.month, d.day) == (12, 31) for d in dates)
    for name in snapshot.TABLE_NAMES:
        counts = [r["rows"] for r in rows if r["table_name"] == name]
        assert len(counts) == len(dates) and counts == sorted(counts)
    for date in (dt.date(2022, 12, 31), dates[-1]):
        found = {name: multiset(df) for name, df in snapshot.read_snapshot(spark, str(tmp_path), str(date), True).items()}
        assert found == tables_up_to(prs, issues, str(date))


def profiled(name: str, df) -> list[tuple]:
    """A table's profile, computed from its collected rows."""
    rows, out = df.collect(), []
    for column, kind in df.dtypes:
        values = [r[column] for r in rows if r[column] is not None]
        sizes = {"bigint": values, "string": [len(v) for v in values if kind == "string"]}.get(kind, [])
        ends = [min(sizes, default=None), max(sizes, default=None)]
        out.append((name, column, len(rows), len(rows) - len(values), len(set(values)),
                    *(ends if kind == "bigint" else [None] * 2), *(ends if kind == "string" else [None] * 2),
                    sum(values) if kind == "boolean" else None))
    return out


def test_column_profiles(spark, odd):
    prs, issues = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("pull_requests", "issues"))
    for tables in (publish.warehouse_tables(prs, issues), publish.warehouse_tables(prs.limit(0), issues)):
        found = list(map(tuple, profile.profile_columns(tables).collect()))
        assert len(found) == 78
        assert sorted(found) == sorted(row for name, df in tables.items() for row in profiled(name, df))
