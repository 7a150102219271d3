"""The star schema on a hand-built case whose counts are worked out by hand.

PR 1: labels A, B; milestone X; one matching issue (which itself carries label Z).
PR 2: labels A, C; milestone X with other counters; two identical matching issues.
PR 3: label B under a new name; no milestone; no issue.
PR 4: empty labels; milestone Y; one issue.   PR 5: null labels, null milestone.
PR 6: one label with a null id; milestone X as in PR 1 but another creator.
Plus an issue with no PR link and one linked to an absent PR.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hubstar.operators.joins import balanced_left_join
from hubstar.plans import warehouse as wh
from tests.builders import issue, issues_frame, label, milestone, prs_frame, pull_request

A, B, C, Z = label(1, "A"), label(2, "B"), label(3, "C"), label(9, "Z")
B_RENAMED = label(2, "b renamed")
X = milestone(100)
X_LATER = milestone(100, open_issues=9, updated_at="2024-03-01T00:00:00Z")
X_OTHER_CREATOR = milestone(100, creator="dave")
Y = milestone(200)


@pytest.fixture(scope="module")
def case(spark):
    prs = prs_frame(spark, [
        pull_request(1, [A, B], X),
        pull_request(2, [A, C], X_LATER),
        pull_request(3, [B_RENAMED], None),
        pull_request(4, [], Y),
        pull_request(5, None, None),
        pull_request(6, [label(None, "no id")], X_OTHER_CREATOR),
    ])
    issues = issues_frame(spark, [
        issue(11, pr_id=1, labels=[Z]),
        issue(12, pr_id=2), issue(12, pr_id=2),
        issue(14, pr_id=4),
        issue(15),
        issue(16, pr_id=99),
    ])
    return prs, issues


def test_row_counts(case):
    prs, issues = case
    assert wh.prepared_pull_requests(prs).count() == 6
    assert wh.prepared_issues(issues).count() == 6
    assert wh.label_occurrences(prs).count() == 6
    labels = wh.dim_labels(prs)
    assert labels.count() == 4 and labels.select("id").distinct().count() == 3
    assert wh.milestone_occurrences(prs).count() == 6
    ms = wh.dim_milestones(prs)
    assert ms.count() == 3 and ms.select("id").distinct().count() == 2
    assert wh.fact_pr_issues(prs, issues).count() == 8
    assert wh.fact_pr_issues(prs, issues, keep_unlabelled=True).count() == 10


def test_fact_grain_and_nulls(case):
    prs, issues = case
    fact = wh.fact_pr_issues(prs, issues)
    assert fact.columns == wh.FACT_COLUMNS and len(fact.columns) == 56
    per_pr = {r["pr_id"]: r["count"] for r in fact.groupBy("pr_id").count().collect()}
    assert per_pr == {1: 2, 2: 4, 3: 1, 6: 1}
    pr3 = fact.where("pr_id = 3").collect()
    assert all(r["issue_id"] is None and r["pr_milestone_id"] is None for r in pr3)
    assert fact.where("pr_id = 6").first()["pr_label_id"] is None
    assert fact.where("pr_label_id = 9").count() == 0


def test_keep_unlabelled_adds_null_label_rows(case):
    prs, issues = case
    fact = wh.fact_pr_issues(prs, issues, keep_unlabelled=True)
    extra = fact.where("pr_id in (4, 5)").collect()
    assert sorted((r["pr_id"], r["pr_label_id"], r["issue_id"]) for r in extra) == [(4, None, 14), (5, None, None)]


def test_latest_fact_deduplicates_copies(spark, case):
    prs, issues = case
    assert wh.fact_pr_issues_latest(prs, issues).count() == 6


def test_dimension_latest_and_conflicts(case):
    prs, _ = case
    latest = {r["id"]: r for r in wh.dim_milestones_latest(prs).collect()}
    assert set(latest) == {100, 200} and latest[100]["open_issues"] == 9
    conflicts = {(r["dimension"], r["id"]): r for r in wh.dimension_key_conflicts(prs).collect()}
    assert conflicts[("label", 2)]["names"] == ["B", "b renamed"]
    assert conflicts[("milestone", 100)]["versions"] == 2


def test_timestamps_parse_strictly(spark):
    from hubstar.functions.timestamps import parse_utc
    values = ["2024-01-31T09:00:00Z", "2024-01-31T09:00:00.5Z", "2024-01-31T09:00:00.1234567Z",
              "0000-00-00T00:00:00Z", "2024-02-30T00:00:00Z", "2024-01-31 09:00:00Z",
              "2024-01-31T09:00:00+01:00", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc("s"))).collect()]
    assert got[0] == 1706691600000000 and got[1] == 1706691600500000
    assert got[2:] == [None] * 6


def test_repeated_issue_rows_of_one_pull_request_all_join(case):
    prs, issues = case
    linked = issues.where("id = 14")
    for _ in range(6):
        linked = linked.unionByName(linked)
    fact = wh.fact_pr_issues(prs, linked, keep_unlabelled=True)
    per_pr = {r["pr_id"]: r["count"] for r in fact.groupBy("pr_id").count().collect()}
    assert per_pr == {1: 2, 2: 2, 3: 1, 4: 64, 5: 1, 6: 1}


def test_balanced_join_is_a_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (4, None)], "id int, k string")
    right = spark.createDataFrame([("a", 7), ("a", 7), (None, 8), ("c", 9)], "j string, v int")
    got = balanced_left_join(left, right, "k", "j").collect()
    want = left.join(right, left["k"] == right["j"], "left").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_balanced_join_shuffles_the_left_side_once(spark):
    key = lambda df, name: df.select(F.when(F.col("id") % 5 != 0, F.col("id") % 7).alias(name), "id")
    left, right = key(spark.range(40), "k"), key(spark.range(4), "j").withColumnRenamed("id", "v")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        joined = balanced_left_join(left, right, "k", "j")
        got = joined.collect()
        want = left.join(right, left["k"] == right["j"], "left").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert "ReusedExchange" in joined._jdf.queryExecution().executedPlan().toString()
