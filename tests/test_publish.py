"""Publishing snapshots: append doubles, republish converges and marks completion."""

from __future__ import annotations

import pytest

from hubstar.plans import landing, publish
from hubstar.plans import warehouse as wh
from hubstar.sinks import snapshot


@pytest.fixture(scope="module")
def inputs(spark, small):
    prs = spark.read.parquet(f"{small}/pull_requests.parquet")
    issues = spark.read.parquet(f"{small}/issues.parquet")
    want = {"pr_issues": wh.fact_pr_issues(prs, issues).count(), "labels": wh.dim_labels(prs).count(),
            "milestones": wh.dim_milestones(prs).count()}
    return prs, issues, want


def test_build_appends(spark, inputs, tmp_path):
    prs, issues, want = inputs
    root = str(tmp_path / "wh")
    first = {r["table_name"]: r["rows"] for r in publish.build_warehouse(prs, issues, root, "2026-01-02").collect()}
    assert first == want
    publish.build_warehouse(prs, issues, root, "2026-01-02")
    tables = snapshot.read_snapshot(spark, root, "2026-01-02")
    assert {k: v.count() for k, v in tables.items()} == {k: 2 * v for k, v in want.items()}
    assert tables["pr_issues"].columns == wh.FACT_COLUMNS


def test_build_rejects_bad_arguments(inputs):
    prs, issues, _ = inputs
    with pytest.raises(ValueError):
        publish.build_warehouse(prs, issues, "hive://db/x", "2026-01-02")
    with pytest.raises(ValueError):
        publish.build_warehouse(prs, issues, "/tmp/x", "02/01/2026")


def test_republish_converges_and_marks(spark, inputs, tmp_path):
    prs, issues, want = inputs
    root = str(tmp_path / "wh")
    other = publish.build_warehouse(prs, issues, root, "2026-01-01")
    publish.build_warehouse(prs, issues, root, "2026-01-02")
    assert not snapshot.is_complete(spark, root, "2026-01-02")
    with pytest.raises(ValueError):
        snapshot.read_snapshot(spark, root, "2026-01-02", require_complete=True)
    # A first attempt stopped after one table: no marker, tables partly rewritten.
    tables = publish.warehouse_tables(prs, issues)
    tables["pr_issues"].write.mode("overwrite").parquet(snapshot.table_dir(root, "2026-01-02", "pr_issues"))
    assert not snapshot.is_complete(spark, root, "2026-01-02")
    got = {r["table_name"]: r["rows"] for r in publish.republish_snapshot(prs, issues, root, "2026-01-02").collect()}
    assert got == want and snapshot.is_complete(spark, root, "2026-01-02")
    got = {r["table_name"]: r["rows"] for r in publish.republish_snapshot(prs, issues, root, "2026-01-02").collect()}
    assert got == want
    done = snapshot.read_snapshot(spark, root, "2026-01-02", require_complete=True)
    assert {k: v.count() for k, v in done.items()} == want
    untouched = snapshot.read_snapshot(spark, root, "2026-01-01")
    assert {k: v.count() for k, v in untouched.items()} == {r["table_name"]: r["rows"] for r in other.collect()}


def test_catalog_tables_append(spark, inputs, tmp_path):
    prs, issues, want = inputs
    loc = str(tmp_path / "db")
    first = {r["table_name"]: r["rows"] for r in publish.register_catalog_tables(prs, issues, "hubstar_test", loc).collect()}
    assert first == want
    second = {r["table_name"]: r["rows"] for r in publish.register_catalog_tables(prs, issues, "hubstar_test", loc).collect()}
    assert second == {k: 2 * v for k, v in want.items()}
    assert spark.table("hubstar_test.pr_issues").columns == wh.FACT_COLUMNS


def test_appending_to_a_complete_snapshot_unmarks_it(spark, small, tmp_path):
    prs, issues = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("pull_requests", "issues"))
    publish.republish_snapshot(prs, issues, str(tmp_path), "2025-01-01")
    assert snapshot.is_complete(spark, str(tmp_path), "2025-01-01")
    publish.build_warehouse(prs, issues, str(tmp_path), "2025-01-01")
    assert not snapshot.is_complete(spark, str(tmp_path), "2025-01-01")


def test_warehouse_from_raw_lines(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_exports.parquet")
    got = {r["table_name"]: r["rows"] for r in publish.build_warehouse_from_raw(
        raw, f"{tmp_path}/landed", f"{tmp_path}/out", "2026-12-01").collect()}
    landed = landing.classify(raw)
    want = publish.warehouse_tables(landing.landed_records(landed, "pull_request"), landing.landed_records(landed, "issue"))
    assert got == {n: t.count() for n, t in want.items()} | {"quarantine": landing.quarantined_lines(landed).count()}
