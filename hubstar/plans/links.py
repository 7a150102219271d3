"""Links between PRs and issues: URL links, body references, link coverage, work components, rank.

Issues point at PRs through ``pull_request.url``; bodies point at issues
through '#N', 'owner/name#N' and 'Closes #N' references. These jobs check the
URL links, resolve references to issue ids, and treat both as a graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubstar.functions.text import issue_references
from hubstar.functions.timestamps import hours_between, parse_utc
from hubstar.functions.urls import repo_of
from hubstar.operators.graph import connected_components, stationary_rank
from hubstar.plans import sqltext as sq
from hubstar.operators.partitioning import spread
from hubstar.plans.current import latest_facts

PR_KIND = "pull_request"
ISSUE_KIND = "issue"


def _pr_urls(prs: DataFrame) -> DataFrame:
    return prs.select(F.col("url").alias("pr_url")).where(F.col("pr_url").isNotNull()).distinct()


def unmatched_issue_links(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Issue links to PR URLs that match no exported PR, flagging trailing-slash mismatches."""
    links = issues.select("id", repo_of("url").alias("repo"), "number",
                          F.col("pull_request.url").alias("pull_request_url"))
    links = links.where(F.col("pull_request_url").isNotNull())
    pr_urls = _pr_urls(prs)
    unmatched = links.join(pr_urls, links["pull_request_url"] == pr_urls["pr_url"], "left_anti")
    pairs = unmatched.groupBy("id", "pull_request_url").agg(
        F.min("repo").alias("repo"), F.min("number").alias("number"))
    trimmed = F.when(F.col("pull_request_url").endswith("/"),
                     F.expr("substring(pull_request_url, 1, length(pull_request_url) - 1)"))
    pairs = pairs.withColumn("trimmed", trimmed)
    flagged = pairs.join(pr_urls, pairs["trimmed"] == pr_urls["pr_url"], "left")
    return flagged.select("id", "repo", "number", "pull_request_url",
                          F.col("pr_url").isNotNull().alias("slash_only"))


def pr_issue_link_coverage(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Per repo, the share of PR ids that some issue links to by exact URL."""
    links = issues.select(F.col("pull_request.url").alias("link")).where(
        F.col("link").isNotNull()).distinct()
    rows = prs.select("id", "url", repo_of("url").alias("repo"))
    flagged = rows.join(links, rows["url"] == links["link"], "left")
    per = flagged.groupBy("repo").agg(
        F.countDistinct("id").alias("prs"),
        F.countDistinct(F.when(F.col("link").isNotNull(), F.col("id"))).alias("linked"),
    )
    return per.select("repo", "prs", "linked", (F.col("linked") / F.col("prs")).alias("share"))


def body_references(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Issue references in every PR and issue body, resolved to the smallest matching issue id."""
    sources = spread(prs.select(F.lit(PR_KIND).alias("source_kind"), "id", "url", "body").unionByName(
        issues.select(F.lit(ISSUE_KIND).alias("source_kind"), "id", "url", "body")))
    refs = sources.select(
        "source_kind", F.col("id").alias("source_id"), repo_of("url").alias("source_repo"),
        F.explode(issue_references("body")).alias("r"))
    refs = refs.select(
        "source_kind", "source_id", "source_repo",
        F.coalesce(F.nullif(F.col("r.repo"), F.lit("")), F.col("source_repo")).alias("target_repo"),
        F.col("r.number").cast("bigint").alias("target_number"),
        (F.col("r.keyword") != "").alias("closing"),
    )
    per = refs.groupBy("source_kind", "source_id", "target_repo", "target_number").agg(
        F.min("source_repo").alias("source_repo"), F.max("closing").alias("closing"))
    targets = issues.groupBy(repo_of("url").alias("target_repo"),
                             F.col("number").alias("target_number")).agg(
        F.min("id").alias("target_issue_id"))
    out = per.join(targets, ["target_repo", "target_number"], "left")
    return out.select("source_kind", "source_id", "source_repo", "target_repo", "target_number",
                      "closing", "target_issue_id")


def closing_lead_time(prs: DataFrame, issues: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Hours from an issue's creation to the merge of a PR that closes it by keyword."""
    refs = references if references is not None else body_references(prs, issues)
    links = refs.where((F.col("source_kind") == PR_KIND) & F.col("closing")
                       & F.col("target_issue_id").isNotNull()).select(
        F.col("source_id").alias("pr_id"), F.col("target_issue_id").alias("issue_id")).distinct()
    pr = latest_facts(prs, merged=F.col("merged"), merged_ts=parse_utc("merged_at")).withColumnRenamed("id", "pr_id")
    pr = pr.where(F.col("merged") & F.col("merged_ts").isNotNull())
    iss = latest_facts(issues, repo=repo_of("url"), created_ts=parse_utc("created_at")).withColumnRenamed("id", "issue_id")
    iss = iss.where(F.col("created_ts").isNotNull())
    out = links.join(pr, "pr_id").join(iss, "issue_id")
    return out.select("pr_id", "issue_id", "repo",
                      hours_between("created_ts", "merged_ts").alias("lead_hours"))


def _vertex(kind_col, id_col):
    """Vertex key: id * 2 plus 1 for issues, so ordering by key orders by id."""
    return F.col(id_col) * F.lit(2) + F.when(F.col(kind_col) == ISSUE_KIND, 1).otherwise(0)


def _nodes(prs: DataFrame, issues: DataFrame) -> DataFrame:
    nodes = prs.select(F.lit(PR_KIND).alias("kind"), F.col("id").alias("node_id")).unionByName(
        issues.select(F.lit(ISSUE_KIND).alias("kind"), F.col("id").alias("node_id")))
    nodes = nodes.where(F.col("node_id").isNotNull()).distinct()
    return nodes.withColumn("vertex", _vertex("kind", "node_id"))


def _reference_edges(references: DataFrame) -> DataFrame:
    refs = references.where(F.col("target_issue_id").isNotNull())
    return refs.select(_vertex("source_kind", "source_id").alias("src"),
                       (F.col("target_issue_id") * F.lit(2) + F.lit(1)).alias("dst"))


def linked_work_components(prs: DataFrame, issues: DataFrame,
                           references: DataFrame | None = None) -> DataFrame:
    """Connected components over PR-issue URL links and resolved body references."""
    refs = references if references is not None else body_references(prs, issues)
    nodes = _nodes(prs, issues)
    pr_urls = prs.select(F.col("id").alias("pr_id"), F.col("url").alias("u")).where(
        F.col("u").isNotNull()).distinct()
    issue_links = issues.select(F.col("id").alias("issue_id"), F.col("pull_request.url").alias("u"))
    issue_links = issue_links.where(F.col("u").isNotNull()).distinct()
    link_edges = issue_links.join(pr_urls, "u").select(
        (F.col("pr_id") * F.lit(2)).alias("src"), (F.col("issue_id") * F.lit(2) + F.lit(1)).alias("dst"))
    edges = link_edges.unionByName(_reference_edges(refs))
    comp = connected_components(nodes.select("vertex"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = nodes.join(comp, "vertex").join(sizes, "component")
    return out.select("kind", "node_id", F.floor(F.col("component") / 2).cast("bigint").alias("component"),
                      "size")


def issue_reference_rank(prs: DataFrame, issues: DataFrame,
                         references: DataFrame | None = None) -> DataFrame:
    """Stationary link-rank of PR and issue nodes over the directed reference graph."""
    refs = references if references is not None else body_references(prs, issues)
    nodes = _nodes(prs, issues)
    ranks = stationary_rank(nodes.select("vertex"), _reference_edges(refs))
    return nodes.join(ranks, "vertex").select("kind", "node_id", "rank")


UNMATCHED_ISSUE_LINKS_SQL = f"""
WITH pr AS (SELECT DISTINCT url FROM pull_requests WHERE url IS NOT NULL),
l AS (SELECT id, {sq.repo('url')} AS repo, number, pull_request.url AS pull_request_url FROM issues
      WHERE pull_request.url IS NOT NULL AND pull_request.url NOT IN (SELECT url FROM pr)),
g AS (SELECT id, pull_request_url, min(repo) AS repo, min(number) AS number FROM l GROUP BY 1, 2)
SELECT id, repo, number, pull_request_url,
  (pull_request_url LIKE '%/' AND substr(pull_request_url, 1, length(pull_request_url) - 1) IN (SELECT url FROM pr)) AS slash_only
FROM g
"""

PR_ISSUE_LINK_COVERAGE_SQL = f"""
WITH links AS (SELECT DISTINCT pull_request.url AS link FROM issues WHERE pull_request.url IS NOT NULL),
r AS (SELECT id, {sq.repo('url')} AS repo, url IN (SELECT link FROM links) AS linked FROM pull_requests)
SELECT repo, count(DISTINCT id) AS prs, count(DISTINCT id) FILTER (WHERE linked) AS linked,
  count(DISTINCT id) FILTER (WHERE linked) / count(DISTINCT id) AS share
FROM r GROUP BY repo
"""
