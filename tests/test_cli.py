"""The command-line jobs end to end on the sf0.001 tables."""

from __future__ import annotations

import os

from hubstar import cli
from hubstar.sinks import snapshot


def test_build_warehouse_command(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = str(tmp_path / "out")
    cli.main(["build-warehouse", "--pull-requests", f"{tables}/pull_requests.parquet",
              "--issues", f"{tables}/issues.parquet", "--root", root, "--run-date", "2026-10-01",
              "--mode", "overwrite"])
    assert snapshot.is_complete(spark, root, "2026-10-01")
    tables_out = snapshot.read_snapshot(spark, root, "2026-10-01", require_complete=True)
    assert tables_out["pr_issues"].count() > 0


def test_a_warehouse_kept_up_to_date(spark, tmp_path, capsys):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    exports = ["--pull-requests", f"{tables}/pull_requests.parquet", "--issues", f"{tables}/issues.parquet", "--root", str(tmp_path)]
    cli.main(["start-warehouse", *exports, "--run-date", "2026-10-01"])
    cli.main(["refresh-warehouse", "--raw", f"{tables}/raw_exports.parquet", "--root", str(tmp_path),
              "--base-date", "2026-10-01", "--run-date", "2026-10-02"])
    assert "added" in capsys.readouterr().out
    cli.main(["backfill", *exports, "--run-dates", "2024-12-31"])
    assert all(snapshot.is_complete(spark, str(tmp_path), day) for day in ("2026-10-01", "2026-10-02", "2024-12-31"))
