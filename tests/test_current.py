"""Current rows of wide exports: whole rows stay where they are unless copies tie."""

from __future__ import annotations

from pyspark.sql import functions as F

from hubstar.plans import current, history, landing, refresh
from tests.builders import issue, issues_frame, label, prs_frame, pull_request

NEWER = "2024-03-01T00:00:00Z"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _copies(spark):
    """PR 1 in two copies, PRs 2 and 3 in one each."""
    return prs_frame(spark, [pull_request(1, [label(7, "bug")]), pull_request(1, [], updated_at=NEWER),
                             pull_request(2, None), pull_request(3, [label(7, "bug")])])


def test_refresh_state_moves_no_whole_rows(spark):
    state = refresh.initial_state(_copies(spark), issues_frame(spark, [issue(1), issue(1, updated_at=NEWER), issue(2)]))
    for name, rows in (("pull_requests", 3), ("issues", 2)):
        assert state[name].count() == rows
        assert "Exchange hashpartitioning" not in _plan(state[name])


def test_changes_compare_only_prs_with_several_copies(spark, monkeypatch):
    written = {}

    def record(df, name):
        written[name] = df.count()
        return df

    monkeypatch.setattr(history, "materialize", record)
    got = history.pr_version_changes(_copies(spark)).collect()
    assert [(r["id"], r["changed"]) for r in got] == [(1, ["labels", "updated_at"])]
    assert written["distinct-copies"] == 2


def test_unlabelled_prs_read_few_columns(spark):
    prs = _copies(spark).withColumn("body", F.raise_error(F.lit("read")).cast("string"))
    got = sorted(tuple(r) for r in current.unlabelled_pull_requests(prs).collect())
    assert got == [(1, "o/r", 1, False, True), (2, "o/r", 2, True, False)]


def test_upserts_sort_no_whole_rows(spark):
    found = landing.current_rows(landing.export_candidates(_copies(spark), "pull_request"), "pull_request")
    assert found.count() == 3 and "SortAggregate" not in _plan(found)


def test_latest_copies_sort_no_whole_rows(spark):
    found = current.latest_copies(_copies(spark))
    assert {r["id"]: r["updated_at"] for r in found.collect()}[1] == NEWER
    assert found.count() == 3 and "SortAggregate" not in _plan(found)
