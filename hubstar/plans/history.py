"""History reconstructed from export copies: label versions, milestone progress, PR changes.

Every export copy is an observation at its parsed ``updated_at``. Jobs first
collapse repeated observations with partial aggregates, then order the
(much smaller) distinct observations per key with windows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubstar import schemas
from hubstar.functions.timestamps import parse_utc
from hubstar.functions.urls import repo_of
from hubstar.operators import series
from hubstar.plans import sqltext as sq
from hubstar.session import materialize


def label_observations(prs: DataFrame) -> DataFrame:
    """(label_id, ts, name, color, description, is_default) per label element with a parseable time."""
    obs = prs.select(parse_utc("updated_at").alias("ts"), F.explode("labels").alias("l"))
    obs = obs.where(F.col("ts").isNotNull() & F.col("l.id").isNotNull())
    return obs.select(F.col("l.id").alias("label_id"), "ts", F.col("l.name").alias("name"),
                      F.col("l.color").alias("color"), F.col("l.description").alias("description"),
                      F.col("l.default").alias("is_default"))


def label_history(prs: DataFrame) -> DataFrame:
    """Versions of each label (name, colour, description, default) with validity intervals.

    Observations are sorted by time, then by version; consecutive equal
    versions form one run. Identical observations are collapsed first (a
    partial aggregate), and the ordered steps run per label and UTC day
    (``hubstar.operators.series``), so a label seen on a third of all PR
    copies is still spread over many tasks.
    """
    return runs_from_observations(label_observations(prs).distinct())


def runs_from_observations(obs: DataFrame) -> DataFrame:
    """Label history rows from distinct (label_id, ts, name, color, description, is_default) observations."""
    version = ["name", "color", "description", "is_default"]
    v = F.struct(*[F.col(c) for c in version])
    marked = series.previous_value(obs, "label_id", "ts", version, v, "__prev")
    runs = marked.where(F.col("__prev").isNull() | ~v.eqNullSafe(F.col("__prev"))).drop("__prev")
    runs = series.row_number(runs, "label_id", "ts", version, "version_no")
    runs = series.next_time(runs, "label_id", "ts", version, "valid_to")
    return runs.select("label_id", "version_no", *version, F.col("ts").alias("valid_from"), "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))


def extend_label_history(prs: DataFrame, root: str) -> DataFrame:
    """Extend the stored label history under ``root`` with the observations in ``prs``.

    ``<root>/observations`` is an append-only table of distinct label
    observations: each run appends only those not stored yet (an anti-join),
    so rerunning with the same exports adds nothing. The history is derived
    from all stored observations and written as a new version under
    ``<root>/history`` (earlier versions stay readable); late
    copies (older than the current version) therefore land in the right run
    instead of being appended after it.
    """
    spark = prs.sparkSession
    obs_path = f"{root.rstrip('/')}/observations"
    new = label_observations(prs).distinct()
    try:
        stored = spark.read.schema(new.schema).parquet(obs_path)
        stored.limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored = None
    if stored is not None:
        key = ["label_id", "ts", "name", "color", "description", "is_default"]
        cond = [new[c].eqNullSafe(stored[c]) for c in key]
        new = new.join(stored, cond, "left_anti")
    new.write.mode("append").parquet(obs_path)
    observations = spark.read.schema(new.schema).parquet(obs_path)
    history = runs_from_observations(observations)
    path = f"{root.rstrip('/')}/history/version={uuid.uuid4().hex}"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def milestone_history(prs: DataFrame) -> DataFrame:
    """Milestone counters and state at each distinct milestone update time seen in PRs."""
    m = prs.select("milestone").where(F.col("milestone.id").isNotNull())
    m = m.select(F.col("milestone.id").alias("milestone_id"),
                 parse_utc("milestone.updated_at").alias("updated_at"),
                 F.col("milestone").dropFields("creator").alias("value"))
    m = m.where(F.col("updated_at").isNotNull())
    per = m.groupBy("milestone_id", "updated_at").agg(
        F.countDistinct(F.col("value")).alias("copies"),
        F.max("value.closed_issues").alias("closed_issues"),
        F.min("value.open_issues").alias("open_issues"),
        F.max((F.col("value.state") == "closed").cast("int")).alias("any_closed"),
        F.min("value.state").alias("min_state"),
    )
    per = series.next_time(per, "milestone_id", "updated_at", [], "valid_to")
    return per.select(
        "milestone_id", "updated_at",
        F.col("copies").cast("bigint").alias("copies"),
        "closed_issues", "open_issues",
        F.when(F.col("any_closed") == 1, F.lit("closed")).otherwise(F.col("min_state")).alias("state"),
        "valid_to",
    )


def pr_version_changes(prs: DataFrame) -> DataFrame:
    """Top-level fields that changed between consecutive distinct export copies of each PR.

    Copies are ordered by parsed updated_at (unparseable first), then by the
    whole row; the ordering runs per PR and UTC day, so a PR with very many
    copies is not sorted in one task. Rows of PRs with a single copy are left
    where they are.
    """
    cols = schemas.PULL_REQUEST_COLUMNS
    several = prs.groupBy(F.col("id").alias("__id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__id")
    copies = prs.join(materialize(several, "copied-ids"), F.col("id").eqNullSafe(F.col("__id")), "left_semi")
    distinct = materialize(copies.select(*[F.col(f"`{c}`") for c in cols]).distinct(), "distinct-copies")
    keyed = distinct.withColumn("__ts", parse_utc("updated_at"))
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    paired = series.previous_value(keyed, "id", "__ts", [f"`{c}`" for c in cols], row, "__prev")
    paired = paired.where(F.col("__prev").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"__prev.`{c}`").eqNullSafe(F.col(f"`{c}`")), F.lit(c)) for c in cols]))
    return paired.select("id", F.col("__prev.updated_at").alias("from_updated_at"),
                         F.col("updated_at").alias("to_updated_at"),
                         F.array_sort(changed).alias("changed"))


def draft_conversions(prs: DataFrame) -> DataFrame:
    """PRs seen as draft and later as ready for review, with when each state was first seen."""
    obs = prs.select("id", "url", "draft", parse_utc("updated_at").alias("ts")).where(
        F.col("ts").isNotNull())
    first_draft = obs.where(F.col("draft")).groupBy("id").agg(F.min("ts").alias("first_draft_at"))
    ready = obs.where(~F.col("draft")).join(first_draft, "id").where(
        F.col("ts") > F.col("first_draft_at"))
    per = ready.groupBy("id").agg(F.min("ts").alias("ready_seen_at"),
                                  F.min("first_draft_at").alias("first_draft_at"))
    repos = prs.groupBy("id").agg(F.min(repo_of("url")).alias("repo"))
    return per.join(repos, "id").select("id", "repo", "first_draft_at", "ready_seen_at")


MILESTONE_HISTORY_SQL = f"""
WITH m AS (SELECT milestone.id AS milestone_id, {sq.ts('milestone.updated_at')} AS updated_at,
                  struct_pack(url := milestone.url, html_url := milestone.html_url, labels_url := milestone.labels_url,
                    id := milestone.id, node_id := milestone.node_id, number := milestone.number,
                    title := milestone.title, description := milestone.description,
                    open_issues := milestone.open_issues, closed_issues := milestone.closed_issues,
                    state := milestone.state, created_at := milestone.created_at,
                    updated_at := milestone.updated_at, due_on := milestone.due_on,
                    closed_at := milestone.closed_at) AS v
           FROM pull_requests WHERE milestone.id IS NOT NULL),
g AS (SELECT milestone_id, updated_at, count(DISTINCT v) AS copies, max(v.closed_issues) AS closed_issues,
        min(v.open_issues) AS open_issues,
        CASE WHEN bool_or(v.state = 'closed') THEN 'closed' ELSE min(v.state) END AS state
      FROM m WHERE updated_at IS NOT NULL GROUP BY 1, 2)
SELECT *, lead(updated_at) OVER (PARTITION BY milestone_id ORDER BY updated_at) AS valid_to FROM g
"""

DRAFT_CONVERSIONS_SQL = f"""
WITH o AS (SELECT id, draft, {sq.ts('updated_at')} AS ts FROM pull_requests WHERE {sq.ts('updated_at')} IS NOT NULL),
d AS (SELECT id, min(ts) AS first_draft_at FROM o WHERE draft GROUP BY id),
r AS (SELECT o.id, min(o.ts) AS ready_seen_at FROM o JOIN d USING (id) WHERE NOT o.draft AND o.ts > d.first_draft_at GROUP BY o.id),
repo AS (SELECT id, min({sq.repo('url')}) AS repo FROM pull_requests GROUP BY id)
SELECT r.id, repo.repo, d.first_draft_at, r.ready_seen_at FROM r JOIN d USING (id) JOIN repo USING (id)
"""
