"""The star schema: prepared PRs and issues, the PR-issue fact, label and milestone dimensions.

Grain and semantics follow the published warehouse:

* ``prepared_pull_requests``: one row per PR row and label element; PRs with
  a null or empty label array give no row (``keep_unlabelled`` keeps them
  with a null label key).
* ``fact_pr_issues``: those rows left-joined to every issue row whose
  ``pull_request.url`` equals the PR URL exactly, so a PR with L labels and I
  matching issue rows gives L x max(I, 1) rows.
* ``dim_labels`` / ``dim_milestones``: label and milestone objects embedded in
  PR rows, null ids removed, distinct over the whole row -- an id has several
  rows when its embedded copies differ.

Plan shape: the fact joins PR rows *before* unnesting labels. The rows are the
same, but each PR row (with its possibly large body) crosses the shuffle once
instead of once per label. No broadcast is forced: issues grow with PRs, and
adaptive execution switches to a broadcast join only when the measured issue
side is below the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubstar import schemas
from hubstar.functions.timestamps import parse_utc
from hubstar.operators.joins import balanced_left_join
from hubstar.operators.latest import latest_per_key
from hubstar.operators.nested import dimension, flatten, prefixed

PR_FACT_COLUMNS = [f"pr_{c}" for c in schemas.FACT_PR_FIELDS] + ["pr_milestone_id", "pr_label_id"]
ISSUE_FACT_COLUMNS = [f"issue_{c}" for c in schemas.FACT_ISSUE_FIELDS] + ["issue_pull_request_url"]
FACT_COLUMNS = PR_FACT_COLUMNS + ISSUE_FACT_COLUMNS


def pr_rows(prs: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """PR scalars prefixed pr_, the milestone key, and the array of label ids."""
    rows = prs.select(
        *prefixed(schemas.FACT_PR_FIELDS, "pr_"),
        F.col("milestone.id").alias("pr_milestone_id"),
        F.col("labels.id").alias("_label_ids"),
    )
    if not keep_unlabelled:
        rows = rows.where(F.size("_label_ids") > 0)
    return rows


def unnest_labels(df: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    gen = F.explode_outer if keep_unlabelled else F.explode
    cols = [c for c in df.columns if c != "_label_ids"]
    out = df.select(*cols, gen("_label_ids").alias("pr_label_id"))
    return out.select(*[c for c in FACT_COLUMNS if c in out.columns])


def prepared_pull_requests(prs: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """One row per PR row and label element: 38 scalars prefixed pr_, milestone and label keys."""
    return unnest_labels(pr_rows(prs, keep_unlabelled), keep_unlabelled)


def prepared_issues(issues: DataFrame) -> DataFrame:
    """One row per issue row: 15 scalars prefixed issue_ and the linked PR's URL."""
    return issues.select(
        *prefixed(schemas.FACT_ISSUE_FIELDS, "issue_"),
        F.col("pull_request.url").alias("issue_pull_request_url"),
    )


def fact_pr_issues(prs: DataFrame, issues: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """The 56-column fact: PR rows per label, left-joined to issue rows by exact PR URL.

    The join splits the rows of a heavily linked PR over several tasks.
    """
    left = pr_rows(prs, keep_unlabelled)
    right = prepared_issues(issues)
    joined = balanced_left_join(left, right, "pr_url", "issue_pull_request_url")
    return unnest_labels(joined, keep_unlabelled)


def fact_pr_issues_latest(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """The fact built from the latest copy of each PR id and of each issue id."""
    return fact_pr_issues(latest_rows(prs), latest_rows(issues))


def latest_rows(df: DataFrame) -> DataFrame:
    """The latest copy per id: greatest parsed updated_at (unparseable lowest), then the whole row."""
    return latest_per_key(df, "id", [parse_utc("updated_at")])


def label_occurrences(prs: DataFrame) -> DataFrame:
    """Every label element of every PR row, as the seven label fields in alphabetical order."""
    return flatten(prs.select(F.explode("labels").alias("label")), "label", schemas.LABEL_DIM_COLUMNS)


def dim_labels(prs: DataFrame) -> DataFrame:
    """Distinct label rows from PRs, null ids removed."""
    return dimension(label_occurrences(prs), "id")


def milestone_occurrences(prs: DataFrame) -> DataFrame:
    """The milestone of every PR row in 15 columns (creator dropped); no milestone gives nulls."""
    return flatten(prs, "milestone", schemas.MILESTONE_DIM_COLUMNS)


def dim_milestones(prs: DataFrame) -> DataFrame:
    """Distinct milestone rows from PRs (unlabelled PRs included), null ids removed."""
    return dimension(milestone_occurrences(prs), "id")


def label_copies(prs: DataFrame) -> DataFrame:
    """Every label element with an id, and seen_at: the time of the PR row that carries it."""
    elems = prs.select(parse_utc("updated_at").alias("seen_at"), F.explode("labels").alias("l"))
    return elems.select("seen_at", *[F.col(f"l.`{c}`").alias(c) for c in schemas.LABEL_DIM_COLUMNS]).where(
        F.col("id").isNotNull())


def newest_labels(copies: DataFrame) -> DataFrame:
    """The last seen copy of each label id, ties going to the greater element comparing color, default,
    description, name, node_id, url. The newest of newest copies is the newest of all."""
    ties = ["color", "default", "description", "name", "node_id", "url"]
    return latest_per_key(copies, "id", [F.col("seen_at")], tie_columns=ties)


def dim_labels_latest(prs: DataFrame) -> DataFrame:
    """One row per label id: the element carried by the most recently updated PR row."""
    return newest_labels(label_copies(prs)).select(*schemas.LABEL_DIM_COLUMNS)


def newest_milestones(copies: DataFrame) -> DataFrame:
    """One row per milestone id: the copy with the greatest updated_at of its own, null ids left out."""
    ties = [c for c in schemas.MILESTONE_DIM_COLUMNS if c not in ("id", "updated_at")]
    best = latest_per_key(copies.where(F.col("id").isNotNull()), "id", [parse_utc("updated_at")], tie_columns=ties)
    return best.select(*schemas.MILESTONE_DIM_COLUMNS)


def dim_milestones_latest(prs: DataFrame) -> DataFrame:
    """One row per milestone id: the copy with the greatest milestone updated_at."""
    return newest_milestones(milestone_occurrences(prs))


def fact_timestamps(fact: DataFrame) -> DataFrame:
    """Fact keys and text timestamps, each followed by its parsed UTC instant (``_ts``)."""
    text_cols = ["pr_created_at", "pr_updated_at", "pr_closed_at", "pr_merged_at",
                 "issue_created_at", "issue_updated_at", "issue_closed_at"]
    cols = ["pr_id", "pr_label_id", "issue_id"]
    for c in text_cols:
        cols += [F.col(c), parse_utc(c).alias(f"{c}_ts")]
    return fact.select(*cols)


def dimension_key_conflicts(prs: DataFrame) -> DataFrame:
    """Label and milestone ids with more than one dimension row, with their distinct names."""
    def conflicts(dim: DataFrame, kind: str, name_col: str) -> DataFrame:
        g = dim.groupBy("id").agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set(name_col)).alias("names"),
        )
        return g.where(F.col("versions") > 1).select(
            F.lit(kind).alias("dimension"), "id", "versions", "names")
    return conflicts(dim_labels(prs), "label", "name").unionByName(
        conflicts(dim_milestones(prs), "milestone", "title"))


# Reference SQL (DuckDB over the raw tables) for the tests.

_PR_SELECT = ",\n  ".join(f"{c} AS pr_{c}" for c in schemas.FACT_PR_FIELDS)
_ISSUE_SELECT = ",\n  ".join(f"{c} AS issue_{c}" for c in schemas.FACT_ISSUE_FIELDS)

PREPARED_PULL_REQUESTS_SQL = f"""
SELECT
  {_PR_SELECT},
  milestone.id AS pr_milestone_id,
  UNNEST(list_transform(labels, lambda x: x.id)) AS pr_label_id
FROM pull_requests
"""

PREPARED_ISSUES_SQL = f"""
SELECT
  {_ISSUE_SELECT},
  pull_request.url AS issue_pull_request_url
FROM issues
"""

FACT_PR_ISSUES_SQL = f"""
SELECT p.*, i.*
FROM ({PREPARED_PULL_REQUESTS_SQL}) p
LEFT JOIN ({PREPARED_ISSUES_SQL}) i ON p.pr_url = i.issue_pull_request_url
"""

FACT_PR_ISSUES_KEEP_UNLABELLED_SQL = f"""
WITH pr AS (
  SELECT {_PR_SELECT},
    milestone.id AS pr_milestone_id,
    CASE WHEN labels IS NULL OR len(labels) = 0 THEN [NULL::BIGINT]
         ELSE list_transform(labels, lambda x: x.id) END AS ids
  FROM pull_requests
), p AS (
  SELECT * EXCLUDE (ids), UNNEST(ids) AS pr_label_id FROM pr
)
SELECT p.*, i.*
FROM p LEFT JOIN ({PREPARED_ISSUES_SQL}) i ON p.pr_url = i.issue_pull_request_url
"""

LABEL_OCCURRENCES_SQL = """
SELECT l.color, l."default", l.description, l.id, l.name, l.node_id, l.url
FROM (SELECT UNNEST(labels) AS l FROM pull_requests)
"""

DIM_LABELS_SQL = f"""
SELECT DISTINCT * FROM ({LABEL_OCCURRENCES_SQL}) WHERE id IS NOT NULL
"""

MILESTONE_OCCURRENCES_SQL = """
SELECT milestone.closed_at, milestone.closed_issues, milestone.created_at, milestone.description,
  milestone.due_on, milestone.html_url, milestone.id, milestone.labels_url, milestone.node_id,
  milestone.number, milestone.open_issues, milestone.state, milestone.title, milestone.updated_at,
  milestone.url
FROM pull_requests
"""

DIM_MILESTONES_SQL = f"""
SELECT DISTINCT * FROM ({MILESTONE_OCCURRENCES_SQL}) WHERE id IS NOT NULL
"""

DIMENSION_KEY_CONFLICTS_SQL = f"""
SELECT 'label' AS dimension, id, count(*) AS versions,
  list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM ({DIM_LABELS_SQL}) GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'milestone', id, count(*),
  list_sort(list_distinct(list(title) FILTER (WHERE title IS NOT NULL)))
FROM ({DIM_MILESTONES_SQL}) GROUP BY id HAVING count(*) > 1
"""
