"""Every job that has reference SQL returns exactly the SQL's rows (as multisets).

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from hubstar import jobs
from hubstar.plans import activity, current, history, landing, links, publish, warehouse
from tests.oracle import assert_same, duck

CASES = {
    "prepared_pull_requests": (jobs.prepared_pull_requests, warehouse.PREPARED_PULL_REQUESTS_SQL),
    "prepared_issues": (jobs.prepared_issues, warehouse.PREPARED_ISSUES_SQL),
    "fact_pr_issues": (jobs.fact_pr_issues, warehouse.FACT_PR_ISSUES_SQL),
    "fact_pr_issues_keep_unlabelled": (jobs.fact_pr_issues_keep_unlabelled,
                                       warehouse.FACT_PR_ISSUES_KEEP_UNLABELLED_SQL),
    "label_occurrences": (jobs.label_occurrences, warehouse.LABEL_OCCURRENCES_SQL),
    "dim_labels": (jobs.dim_labels, warehouse.DIM_LABELS_SQL),
    "milestone_occurrences": (jobs.milestone_occurrences, warehouse.MILESTONE_OCCURRENCES_SQL),
    "dim_milestones": (jobs.dim_milestones, warehouse.DIM_MILESTONES_SQL),
    "dimension_key_conflicts": (jobs.dimension_key_conflicts, warehouse.DIMENSION_KEY_CONFLICTS_SQL),
    "latest_pull_requests": (jobs.latest_pull_requests, current.LATEST_PULL_REQUESTS_SQL),
    "latest_issues": (jobs.latest_issues, current.LATEST_ISSUES_SQL),
    "unlabelled_pull_requests": (jobs.unlabelled_pull_requests, current.UNLABELLED_PULL_REQUESTS_SQL),
    "prs_per_label": (jobs.prs_per_label, activity.PRS_PER_LABEL_SQL),
    "milestone_pr_summary": (jobs.milestone_pr_summary, activity.MILESTONE_PR_SUMMARY_SQL),
    "time_to_merge_by_repo": (jobs.time_to_merge_by_repo, activity.TIME_TO_MERGE_BY_REPO_SQL),
    "pr_size_distribution": (jobs.pr_size_distribution, activity.PR_SIZE_DISTRIBUTION_SQL),
    "team_review_load": (jobs.team_review_load, activity.TEAM_REVIEW_LOAD_SQL),
    "reviewer_author_pairs": (jobs.reviewer_author_pairs, activity.REVIEWER_AUTHOR_PAIRS_SQL),
    "bot_share_by_repo": (jobs.bot_share_by_repo, activity.BOT_SHARE_BY_REPO_SQL),
    "issue_closure_reasons": (jobs.issue_closure_reasons, activity.ISSUE_CLOSURE_REASONS_SQL),
    "unmatched_issue_links": (jobs.unmatched_issue_links, links.UNMATCHED_ISSUE_LINKS_SQL),
    "pr_issue_link_coverage": (jobs.pr_issue_link_coverage, links.PR_ISSUE_LINK_COVERAGE_SQL),
    "milestone_history": (jobs.milestone_history, history.MILESTONE_HISTORY_SQL),
    "draft_conversions": (jobs.draft_conversions, history.DRAFT_CONVERSIONS_SQL),
    "export_file_reconciliation": (jobs.export_file_reconciliation,
                                   landing.EXPORT_FILE_RECONCILIATION_SQL),
    "snapshot_sql_views": (jobs.snapshot_sql_views, publish.SNAPSHOT_LABEL_QUESTION_SQL),
}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    n = assert_same(job(spark, folder), duck(folder), sql)
    assert n > 0
