"""Earlier issues that resemble newly delivered ones.

Words weigh ln(1 + N / d), for N past issues of which d hold the word. The
score of two issues is the weight of their shared words over the geometric
mean of the weights of each one's words. New issues are the queries: within a
repository they are compared with all past issues, block by block, so that no
task holds more than one block of either. Every score above zero is found,
common words included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubstar.functions.text import title_words
from hubstar.functions.urls import repo_of
from hubstar.plans.current import latest_facts
from hubstar.session import materialize

#: Issues of one repository that a task compares at once.
NEW_BLOCK, PAST_BLOCK = 2_000, 10_000


def _words(title: str, body: str) -> F.Column:
    """The words of both texts, each as a 64-bit hash."""
    return F.transform(title_words(F.concat_ws("\n", title, body)), lambda w: F.xxhash64(w))


def similar_past_issues(new: DataFrame, past: DataFrame, top: int = 5,
                        new_block: int = NEW_BLOCK, past_block: int = PAST_BLOCK) -> DataFrame:
    """(new_issue, past_issue, score): the ``top`` most similar past issues of the same repository.

    ``new`` has one row per issue, ``past`` all export copies, of which the
    latest count. Issues that stand for PRs take no part. Equal scores go to
    the smaller id. Issues without words, without a repository or without an
    id have no similar ones.
    """
    old = latest_facts(past, repo=repo_of("url"), title=F.col("title"), body=F.col("body"),
                       is_pr=F.col("pull_request").isNotNull()).where("NOT is_pr")
    old = materialize(old.select("id", "repo", _words("title", "body").alias("words")), "past-issue-words")
    asked = new.where("pull_request IS NULL").select("id", repo_of("url").alias("repo"), _words("title", "body").alias("words"))
    asked = materialize(asked, "new-issue-words")
    weights = old.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.log(1 + F.lit(float(old.count())) / F.count(F.lit(1))).alias("weight"))

    def weighed(issues: DataFrame) -> DataFrame:
        each = issues.where("id IS NOT NULL AND repo IS NOT NULL").select("id", "repo", F.explode("words").alias("word"))
        return each.join(weights, "word").groupBy("repo", "id").agg(
            F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("w")).select(
            "repo", "id", F.col("w.word").alias("words"), F.col("w.weight").alias("weights"))

    def blocks(issues: DataFrame, size: int, name: str) -> DataFrame:
        return issues.groupBy("repo").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    def dealt(issues: DataFrame, own: str, other: str) -> DataFrame:
        """Each issue in its block, once for every block of the other side."""
        return issues.join(sizes, "repo").select(
            "repo", "id", "words", "weights", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other))

    sizes = blocks(asked, new_block, "new_part").join(blocks(old, past_block, "past_part"), "repo")

    def compare(news: pd.DataFrame, olds: pd.DataFrame) -> pd.DataFrame:
        found = list(scores(news, olds)) if len(news) and len(olds) else []
        return pd.concat(found) if found else pd.DataFrame({"new_issue": [], "past_issue": [], "score": []})

    def scores(news: pd.DataFrame, olds: pd.DataFrame) -> Iterator[pd.DataFrame]:
        olds = olds.sort_values("id")
        ids = olds["id"].to_numpy()
        total = np.array([w.sum() for w in olds["weights"]])
        words = np.concatenate(olds["words"].to_list())
        holder = np.repeat(np.arange(len(olds)), olds["words"].map(len))
        order = np.argsort(words, kind="stable")
        words, holder = words[order], holder[order]
        for new_id, own, weight in zip(news["id"], news["words"], news["weights"], strict=True):
            first, last = np.searchsorted(words, own), np.searchsorted(words, own, "right")
            shared = np.zeros(len(ids))
            for a, b, w in zip(first, last, weight, strict=True):
                shared[holder[a:b]] += w  # an issue holds a word once
            score = shared / np.sqrt(weight.sum() * total)
            best = np.argsort(-score, kind="stable")[:top]
            best = best[score[best] > 0]
            yield pd.DataFrame({"new_issue": new_id, "past_issue": ids[best], "score": score[best]})

    keys = ["repo", "new_part", "past_part"]
    near = dealt(weighed(asked), "new_part", "past_part").groupBy(*keys).cogroup(
        dealt(weighed(old), "past_part", "new_part").groupBy(*keys)).applyInPandas(
        compare, "new_issue bigint, past_issue bigint, score double")
    rank = F.row_number().over(Window.partitionBy("new_issue").orderBy(F.desc("score"), "past_issue"))
    return near.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")
