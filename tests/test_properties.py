"""Properties of the star schema on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hubstar.plans import warehouse as wh
from tests.builders import issue, issues_frame, label, milestone, prs_frame, pull_request

label_ids = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
label_lists = st.one_of(st.none(), st.lists(label_ids, max_size=3))
prs_spec = st.lists(st.tuples(st.integers(min_value=1, max_value=5), label_lists,
                              st.one_of(st.none(), st.integers(min_value=1, max_value=2))),
                    max_size=6)
issues_spec = st.lists(st.tuples(st.integers(min_value=100, max_value=103),
                                 st.one_of(st.none(), st.integers(min_value=1, max_value=6))),
                       max_size=6)


def _build(spark, prs, issues):
    pr_rows = [pull_request(pid, None if labs is None else [label(lid, f"l{lid}") for lid in labs],
                            milestone(mid) if mid else None) for pid, labs, mid in prs]
    issue_rows = [issue(iid, pr_id=link) for iid, link in issues]
    return prs_frame(spark, pr_rows), issues_frame(spark, issue_rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prs=prs_spec, issues=issues_spec)
def test_fact_grain_and_keys(spark, prs, issues):
    pr_df, issue_df = _build(spark, prs, issues)
    fact = wh.fact_pr_issues(pr_df, issue_df)
    matches = {}
    for _, link in issues:
        if link is not None:
            matches[link] = matches.get(link, 0) + 1
    expected = sum(len(labs) * max(matches.get(pid, 0), 1) for pid, labs, _ in prs if labs)
    assert fact.count() == expected
    dim_ids = {r["id"] for r in wh.dim_labels(pr_df).collect()}
    fact_ids = {r["pr_label_id"] for r in fact.select("pr_label_id").collect()}
    assert {i for i in fact_ids if i is not None} <= dim_ids
    ms_ids = {r["id"] for r in wh.dim_milestones(pr_df).collect()}
    assert {r["pr_milestone_id"] for r in fact.collect() if r["pr_milestone_id"] is not None} <= ms_ids


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prs=prs_spec, issues=issues_spec, parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, prs, issues, parts):
    pr_df, issue_df = _build(spark, prs, issues)
    base = sorted(map(tuple, wh.fact_pr_issues(pr_df, issue_df).collect()), key=repr)
    again = wh.fact_pr_issues(pr_df.repartition(parts), issue_df.repartition(parts + 1))
    assert sorted(map(tuple, again.collect()), key=repr) == base
    latest = sorted(map(tuple, wh.dim_milestones_latest(pr_df.repartition(parts)).collect()), key=repr)
    assert latest == sorted(map(tuple, wh.dim_milestones_latest(pr_df).collect()), key=repr)
