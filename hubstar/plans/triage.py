"""Triage helpers: near-duplicate issue titles and stratified PR samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubstar.functions.text import title_words
from hubstar.functions.urls import repo_of
from hubstar.operators.sampling import sample_per_group
from hubstar.operators.similarity import similar_set_pairs
from hubstar.plans.current import latest_facts


def near_duplicate_issues(issues: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of current plain issues in one repository with title word-set Jaccard >= threshold."""
    latest = latest_facts(issues, repo=repo_of("url"), title=F.col("title"), is_pr=F.col("pull_request").isNotNull())
    sets = latest.where("NOT is_pr").select("id", "repo", title_words("title").alias("words"))
    pairs = similar_set_pairs(sets, "id", "repo", "words", threshold)
    return pairs.select(F.col("id_a").alias("issue_a"), F.col("id_b").alias("issue_b"), "jaccard")


def sample_pull_requests(prs: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Exactly ceil(n * fraction) PR ids per repository, uniformly at random for ``seed``."""
    ids = prs.select("id", repo_of("url").alias("repo")).where(F.col("id").isNotNull())
    ids = ids.groupBy("id").agg(F.min("repo").alias("repo"))
    return sample_per_group(ids, "repo", "id", fraction, seed)
