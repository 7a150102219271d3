"""Labels compared across repositories.

Each repository has labels of its own, so "Bug", "bug " and ":bug: bug" carry
different ids. Their shared name brings them together.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar.functions.text import WORD_PATTERN
from hubstar.functions.urls import repo_of
from hubstar.plans.current import latest_facts
from hubstar.plans.warehouse import dim_labels_latest


def shared_name(name: str | Column) -> Column:
    """The words of a label's name in NFKC and lower case, joined by spaces; the name itself if it has none."""
    pattern = re.compile(WORD_PATTERN)

    def names(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v if v is None else " ".join(
            pattern.findall(unicodedata.normalize("NFKC", v).lower())) or v)

    return F.pandas_udf(names, "string")(F.col(name) if isinstance(name, str) else name)


def cross_repo_labels(prs: DataFrame) -> DataFrame:
    """Per shared name: its label ids, and how many current PRs in how many repositories carry one of them.

    A PR with several of the labels counts once. Names that no current PR
    carries stay, with zeros.
    """
    labels = dim_labels_latest(prs).where("name IS NOT NULL").select("id", shared_name("name").alias("name"))
    carried = latest_facts(prs, repo=repo_of("url"), label_ids=F.array_distinct("labels.id")).select(
        F.col("id").alias("pr"), "repo", F.explode("label_ids").alias("id"))
    # A PR has one repository, so its PRs add up over a name's repositories.
    per_repo = carried.join(labels, "id").select("name", "repo", "pr").distinct().groupBy("name", "repo").agg(
        F.count("pr").alias("prs"))
    used = per_repo.groupBy("name").agg(F.sum("prs").alias("prs"), F.count("repo").alias("repos"))
    ids = labels.groupBy("name").agg(F.sort_array(F.collect_set("id")).alias("label_ids"))
    return ids.join(used, "name", "left").select(
        "name", "label_ids", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("prs", "repos")))
