"""Runnable jobs: each reads the warehouse's input tables from a folder and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per input table (pull_requests,
issues, raw_exports, export_manifests). Jobs that publish tables or keep
stream checkpoints write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubstar.plans import (
    activity, backfill, bulkload, current, erasure, estimates, history, landing, links, models, profile, publish,
    quality, redelivery, refresh, relational, shared_labels, similar_issues, trends, triage, warehouse,
)
from hubstar.operators.partitioning import spread
from hubstar.session import materialize, work_dir
from hubstar.streaming import raw_stream
from hubstar.sources.exports import (
    read_export_manifests, read_issues, read_pull_requests, read_raw_exports, table_path,
)


def pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pull_requests(spark, table_path(tables_dir, "pull_requests"))


def issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_issues(spark, table_path(tables_dir, "issues"))


def raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_exports(spark, table_path(tables_dir, "raw_exports"))


def export_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export_manifests(spark, table_path(tables_dir, "export_manifests"))


# The star schema.

def prepared_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR rows per label with pr_ columns and milestone/label keys."""
    return warehouse.prepared_pull_requests(pull_requests(spark, tables_dir))


def prepared_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue rows with issue_ columns and the linked PR URL."""
    return warehouse.prepared_issues(issues(spark, tables_dir))


def fact_pr_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 56-column PR x label x issue fact table."""
    return warehouse.fact_pr_issues(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def fact_pr_issues_keep_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table with unlabelled PRs kept under a null label key."""
    return warehouse.fact_pr_issues(pull_requests(spark, tables_dir), issues(spark, tables_dir),
                                    keep_unlabelled=True)


def fact_pr_issues_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table from the latest copy of each PR and issue."""
    return warehouse.fact_pr_issues_latest(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def label_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label element on every PR row."""
    return warehouse.label_occurrences(pull_requests(spark, tables_dir))


def dim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dimension as published."""
    return warehouse.dim_labels(pull_requests(spark, tables_dir))


def milestone_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The milestone of every PR row, flattened."""
    return warehouse.milestone_occurrences(pull_requests(spark, tables_dir))


def dim_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The milestone dimension as published."""
    return warehouse.dim_milestones(pull_requests(spark, tables_dir))


def dim_labels_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per label id."""
    return warehouse.dim_labels_latest(pull_requests(spark, tables_dir))


def dim_milestones_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per milestone id."""
    return warehouse.dim_milestones_latest(pull_requests(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with text timestamps and their parsed UTC instants."""
    return warehouse.fact_timestamps(fact_pr_issues(spark, tables_dir))


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per user on any PR or issue."""
    return relational.dim_users(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def dim_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per repository of any PR."""
    return relational.dim_repositories(pull_requests(spark, tables_dir))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension ids whose embedded copies disagree."""
    return warehouse.dimension_key_conflicts(pull_requests(spark, tables_dir))


# Current state and analytics.

# A fixed past instant for the point-in-time snapshot job.
DEFAULT_SNAPSHOT_AS_OF = "2025-01-01T00:00:00Z"


def latest_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every PR; the full 48-column latest rows are written as a table first."""
    full = _write_and_read(current.latest_copies(pull_requests(spark, tables_dir)),
                           work_dir(spark, "latest-pull-requests"))
    return current.pr_state(full)


def latest_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every issue."""
    return current.latest_issues(issues(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PR as known at a fixed past instant."""
    return current.snapshot_as_of(pull_requests(spark, tables_dir), DEFAULT_SNAPSHOT_AS_OF)


def unlabelled_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs whose current copy has no label."""
    return current.unlabelled_pull_requests(pull_requests(spark, tables_dir))


def prs_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.prs_per_label(pull_requests(spark, tables_dir))


def label_merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.label_merge_stats(pull_requests(spark, tables_dir))


def milestone_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.milestone_progress(pull_requests(spark, tables_dir))


def milestone_pr_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.milestone_pr_summary(pull_requests(spark, tables_dir))


def time_to_merge_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.time_to_merge_by_repo(pull_requests(spark, tables_dir))


def pr_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.pr_size_distribution(pull_requests(spark, tables_dir))


def stale_open_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.stale_open_pull_requests(pull_requests(spark, tables_dir))


def review_requests_per_reviewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.review_requests_per_reviewer(pull_requests(spark, tables_dir))


def team_review_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.team_review_load(pull_requests(spark, tables_dir))


def author_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.author_monthly_activity(pull_requests(spark, tables_dir))


def weekly_merge_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_merge_throughput(pull_requests(spark, tables_dir))


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.label_cooccurrence(pull_requests(spark, tables_dir))


def top_labels_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_labels_per_repo(pull_requests(spark, tables_dir))


def bot_share_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.bot_share_by_repo(pull_requests(spark, tables_dir))


def new_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_contributors(pull_requests(spark, tables_dir))


def reviewer_author_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.reviewer_author_pairs(pull_requests(spark, tables_dir))


def open_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.open_backlog_daily(pull_requests(spark, tables_dir))


def issue_reactions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.issue_reactions_summary(issues(spark, tables_dir))


def issue_closure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.issue_closure_reasons(issues(spark, tables_dir))


def unmatched_issue_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.unmatched_issue_links(issues(spark, tables_dir), pull_requests(spark, tables_dir))


def pr_issue_link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.pr_issue_link_coverage(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def body_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.body_references(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def closing_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.closing_lead_time(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def linked_work_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.linked_work_components(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def issue_reference_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.issue_reference_rank(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label versions, written as an extendable history table in a fresh folder."""
    return history.extend_label_history(pull_requests(spark, tables_dir), work_dir(spark, "label-history"))


def milestone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.milestone_history(pull_requests(spark, tables_dir))


def pr_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.pr_version_changes(pull_requests(spark, tables_dir))


def draft_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.draft_conversions(pull_requests(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_authors(pull_requests(spark, tables_dir), issues(spark, tables_dir))


def approx_time_to_merge_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_time_to_merge_quantiles(pull_requests(spark, tables_dir))


def approx_label_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_label_heavy_hitters(pull_requests(spark, tables_dir))


def cross_repo_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of all repositories by shared name, with their PRs and repositories."""
    return shared_labels.cross_repo_labels(pull_requests(spark, tables_dir))


def near_duplicate_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.near_duplicate_issues(issues(spark, tables_dir))


def sample_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.sample_pull_requests(pull_requests(spark, tables_dir))


# Landing raw deliveries.

def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as Parquet at ``path`` and continue from the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _classified_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines classified and typed, spread over the cores first when the log has few splits."""
    return landing.classify(spread(raw_exports(spark, tables_dir)))


def land_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw lines as typed Parquet per entity plus a quarantine table; counts per outcome."""
    return landing.land_raw_exports(raw_exports(spark, tables_dir), work_dir(spark, "landed"))


def parse_pull_request_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed PR records landed from raw lines, written with all 48 fields."""
    landed = landing.landed_records(_classified_raw(spark, tables_dir), "pull_request")
    return landing.parsed_pull_requests(_write_and_read(landed, work_dir(spark, "landed-pull-requests")))


def parse_issue_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed issue records landed from raw lines, written with all 31 fields."""
    landed = landing.landed_records(_classified_raw(spark, tables_dir), "issue")
    return landing.parsed_issues(_write_and_read(landed, work_dir(spark, "landed-issues")))


def quarantine_bad_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be landed, with reasons, written to their own table."""
    bad = landing.quarantined_lines(_classified_raw(spark, tables_dir))
    return _write_and_read(bad, work_dir(spark, "quarantine"))


def infer_export_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed versus declared JSON types per entity and field path."""
    return landing.infer_export_schema(raw_exports(spark, tables_dir))


def export_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests against received lines per delivered file."""
    return landing.export_file_reconciliation(raw_exports(spark, tables_dir),
                                              export_manifests(spark, tables_dir))


def redelivery_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that the exporter must send again, written as a table of runs per file."""
    found = redelivery.redelivery_requests(raw_exports(spark, tables_dir), export_manifests(spark, tables_dir))
    return _write_and_read(found, work_dir(spark, "redelivery-requests"))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records per entity and receipt day."""
    return landing.late_arrivals_report(raw_exports(spark, tables_dir))


def _upsert(spark: SparkSession, tables_dir: str, entity: str, exported: DataFrame) -> DataFrame:
    raw = landing.classify(spread(raw_exports(spark, tables_dir).where(F.col("entity") == entity)))
    landing.quarantined_lines(raw).write.parquet(work_dir(spark, f"quarantine-{entity}s"))
    landed = materialize(landing.landed_records(raw, entity), f"landed-{entity}s")
    current_rows = landing.current_rows(landing.upsert_candidates(exported, landed, entity), entity)
    return _write_and_read(current_rows, work_dir(spark, f"current-{entity}s"))


def upsert_current_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current PR table merged from the nested export and raw deliveries."""
    table = _upsert(spark, tables_dir, "pull_request", pull_requests(spark, tables_dir))
    return landing.current_pull_request_view(table)


def upsert_current_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current issue table merged from the nested export and raw deliveries."""
    table = _upsert(spark, tables_dir, "issue", issues(spark, tables_dir))
    return landing.current_issue_view(table)


def similar_past_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each newly delivered issue, the five most similar earlier issues of its repository."""
    exported = issues(spark, tables_dir)
    merged = _upsert(spark, tables_dir, "issue", exported)
    return similar_issues.similar_past_issues(merged.join(exported.select("id"), "id", "left_anti"), exported)


# Publishing.

# Run dates of the snapshots that these jobs publish: of the exports, and after the raw deliveries.
RUN_DATE = "2026-10-01"
REFRESH_DATE = "2027-02-01"


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact and dimensions as a dated Parquet snapshot in a fresh root."""
    return publish.build_warehouse(pull_requests(spark, tables_dir), issues(spark, tables_dir),
                                   work_dir(spark, "warehouse"), RUN_DATE)


def bulk_load_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact and dimensions for bulk loading, with manifests; texts cut per column."""
    return bulkload.bulk_load_export(pull_requests(spark, tables_dir), issues(spark, tables_dir),
                                     work_dir(spark, "bulk-load"), RUN_DATE)


#: People who asked to be erased.
ERASED_USERS = (503, 1_000_000)


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all exported and landed records without the people of ``ERASED_USERS``; the changed records."""
    landed = work_dir(spark, "landed")
    landing.land_raw_exports(raw_exports(spark, tables_dir), landed)
    delivered, prs, reported = landing.read_landed(spark, landed), pull_requests(spark, tables_dir), issues(spark, tables_dir)
    return erasure.erase_users(prs.unionByName(delivered["pull_requests"].select(*prs.columns)),
                               reported.unionByName(delivered["issues"].select(*reported.columns)),
                               work_dir(spark, "erased"), ERASED_USERS)


def build_warehouse_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw lines, then publish the fact and dimensions of the landed records; rows per table."""
    return publish.build_warehouse_from_raw(
        raw_exports(spark, tables_dir), work_dir(spark, "landed"), work_dir(spark, "warehouse"), RUN_DATE)


def republish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a dated snapshot twice in overwrite mode; one copy per table, marked complete."""
    prs, iss = pull_requests(spark, tables_dir), issues(spark, tables_dir)
    root = work_dir(spark, "warehouse")
    publish.republish_snapshot(prs, iss, root, RUN_DATE)
    return publish.republish_snapshot(prs, iss, root, RUN_DATE)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the warehouse of the exports, then the next snapshot with the raw deliveries merged in; what changed."""
    root = work_dir(spark, "warehouse")
    refresh.start_warehouse(pull_requests(spark, tables_dir), issues(spark, tables_dir), root, RUN_DATE)
    return refresh.refresh_warehouse(raw_exports(spark, tables_dir), root, RUN_DATE, REFRESH_DATE)


def backfill_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the snapshot of every year's end from the copies updated up to it; rows per date and table."""
    return backfill.backfill_snapshots(pull_requests(spark, tables_dir), issues(spark, tables_dir),
                                       work_dir(spark, "warehouse"))


def build_relational_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one table per entity and one per link between them; rows per table."""
    return relational.build_relational_warehouse(pull_requests(spark, tables_dir), issues(spark, tables_dir),
                                                 work_dir(spark, "relational-warehouse"), RUN_DATE)


def profile_warehouse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness, distinct values and ranges of every column of the fact and dimension tables."""
    return profile.profile_columns(publish.warehouse_tables(pull_requests(spark, tables_dir), issues(spark, tables_dir)))


def register_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the tables to a fresh catalog database placed in the shared folder."""
    location = work_dir(spark, "catalog")
    database = "hubstar_" + location.rsplit("-", 1)[-1]
    return publish.register_catalog_tables(pull_requests(spark, tables_dir), issues(spark, tables_dir),
                                           database, location)


def snapshot_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot, register it as SQL views and answer the label question by SQL."""
    root = work_dir(spark, "warehouse")
    publish.build_warehouse(pull_requests(spark, tables_dir), issues(spark, tables_dir), root, RUN_DATE)
    return publish.snapshot_label_question(spark, root, RUN_DATE)


# Streaming over raw deliveries.

RAW_FILE = "raw_exports.parquet"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_stream.raw_stream(spark, tables_dir, RAW_FILE)


def stream_land_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw lines as a checkpointed stream; counts per entity and outcome."""
    out = work_dir(spark, "stream-landed")
    raw_stream.stream_land_raw_exports(_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return raw_stream.landed_counts(spark, out)


def stream_dedup_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw lines from the stream with first receipt time and copy counts."""
    out = work_dir(spark, "stream-dedup")
    raw_stream.stream_dedup_exports(_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return raw_stream.deduplicated_lines(spark, out)


def stream_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct PRs per label id over the raw stream."""
    out = work_dir(spark, "stream-label-counts")
    raw_stream.stream_label_counts(_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return raw_stream.current_label_counts(spark, out)


def stream_upsert_current_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current PR table kept up to date from the raw stream."""
    out = work_dir(spark, "stream-current-prs")
    raw_stream.stream_upsert_current_pull_requests(
        _stream(spark, tables_dir), pull_requests(spark, tables_dir), out, f"{out}/_checkpoint")
    return landing.current_pull_request_view(raw_stream.current_pull_requests(spark, out))


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly PR update counts from the raw stream with a one-day lateness limit."""
    out = work_dir(spark, "stream-hourly")
    raw_stream.stream_hourly_activity(_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return raw_stream.hourly_activity(spark, out)


# Models.

def merge_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge probability of held-out closed PRs."""
    return models.merge_outcome_model(pull_requests(spark, tables_dir))


def label_suggestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three label suggestions for held-out labelled PRs."""
    return models.label_suggestion_model(pull_requests(spark, tables_dir))


def repo_health_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health row per repository."""
    return activity.repo_health_scorecard(pull_requests(spark, tables_dir), issues(spark, tables_dir))


# Trends.

def label_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs per label and month of creation."""
    return trends.label_usage_by_month(pull_requests(spark, tables_dir))


def repo_review_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median hours from opening a PR to its first review request, per repository."""
    return trends.repo_review_latency(pull_requests(spark, tables_dir))


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors of each starting month contribute again in later months."""
    return trends.contributor_retention(pull_requests(spark, tables_dir), issues(spark, tables_dir))
