"""Learned models over the current PR state: merge outcome and label suggestions.

Both hold out the ids with ``id % 5 == 0`` as the test set and train on the
rest, so quality is measured on PRs the model never saw.

* ``merge_outcome_model``: gradient-boosted trees (Spark ML) on size,
  activity, review, draft, milestone, label and time-open signals. Merge
  fields (merged, merged_at, merged_by, merge_commit_sha) are never used.
* ``label_suggestion_model``: a naive Bayes scorer per repository over every
  word of title and body, the author, the branch prefix and a size bucket.
  Most words say nothing about labels, so a G-test on the training PRs keeps
  those whose labels differ from the repository's usual mix. Each distinct set
  of kept evidence is scored once. Only labels used on training PRs of the same
  repository can be suggested.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubstar.functions.timestamps import hours_between, parse_utc
from hubstar.functions.urls import repo_of
from hubstar.plans.current import latest_copies, latest_facts
from hubstar.session import materialize

HOLDOUT_MODULUS = 5


def is_test(id_col: str = "id") -> Column:
    return (F.col(id_col) % HOLDOUT_MODULUS) == 0


def _log1p(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def merge_features(prs: DataFrame) -> DataFrame:
    """Closed PRs' latest copies with the numeric feature set (columns named f_*)."""
    copies = prs.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    positive = lambda hours: F.greatest(F.coalesce(hours, F.lit(0.0)), F.lit(0.0))
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    latest = latest_facts(
        prs, state=F.col("state"), label=F.col("merged").cast("double"),
        f_add=_log1p("additions"), f_del=_log1p("deletions"), f_files=_log1p("changed_files"),
        f_commits=_log1p("commits"), f_comments=_log1p("comments"), f_review=_log1p("review_comments"),
        f_draft=number(F.col("draft")), f_labels=number(F.size("labels")), f_reviewers=number(F.size("requested_reviewers")),
        f_milestone=F.col("milestone").isNotNull().cast("double"),
        f_title=F.log1p(F.coalesce(F.length("title"), F.lit(0))), f_body=F.log1p(F.coalesce(F.length("body"), F.lit(0))),
        f_modify=number(F.col("maintainer_can_modify")),
        f_open_hours=F.log1p(positive(hours_between(parse_utc("created_at"), parse_utc("closed_at")))),
        f_fork_gone=F.col("head.repo").isNull().cast("double"))
    return latest.where(F.col("state") == "closed").drop("state").join(
        copies.select("id", F.col("copies").cast("double").alias("f_copies")), "id")


def merge_outcome_model(prs: DataFrame, seed: int = 7) -> DataFrame:
    """(id, p_merged) for closed test PRs, from a model trained on the other closed PRs."""
    data = merge_features(prs)
    train = data.where(~is_test() & F.col("label").isNotNull())
    numeric = [c for c in data.columns if c.startswith("f_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=numeric, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxDepth=2, maxIter=100, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(data.where(is_test()))
    return scored.select("id", vector_to_array("probability")[1].alias("p_merged"))


def _words(column: str) -> Column:
    words = F.split(F.lower(F.coalesce(F.col(column), F.lit(""))), r"[^\p{L}\p{Nd}]+")
    return F.filter(words, lambda w: w != "")


def _suggestion_tokens() -> Column:
    """Evidence for labels: each word of title and body, the title's first word (often a verb or scope),
    the author and their account type, the head branch's prefix and a size bucket."""
    size = F.coalesce(F.col("additions"), F.lit(0)) + F.coalesce(F.col("deletions"), F.lit(0))
    bucket = (F.when(size < 10, "xs").when(size < 100, "s").when(size < 500, "m")
              .when(size < 1000, "l").otherwise("xl"))
    single = F.array(
        F.concat(F.lit("first="), F.coalesce(F.get(_words("title"), F.lit(0)), F.lit(""))),
        F.concat(F.lit("author="), F.coalesce(F.col("user.login"), F.lit("?"))),
        F.concat(F.lit("type="), F.coalesce(F.col("user.type"), F.lit("?"))),
        F.concat(F.lit("ref="), F.coalesce(F.split(F.col("head.ref"), "/").getItem(0), F.lit("?"))),
        F.concat(F.lit("size="), bucket),
    )
    return F.array_distinct(F.concat(
        single, F.transform(_words("title"), lambda w: F.concat(F.lit("title="), w)),
        F.transform(_words("body"), lambda w: F.concat(F.lit("body="), w))))


def _telling_tokens(token_label: DataFrame, label_n: DataFrame, repos: DataFrame) -> DataFrame:
    """(repo, token) whose labels differ from the repository's mix by a G-test, three deviations above chance."""
    per_token = token_label.join(label_n, ["repo", "label_id"]).groupBy("repo", "token").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.log(F.col("c") / F.col("n_l"))).alias("s"))
    g = 2 * (F.col("s") + F.col("n") * F.log(F.col("n_pairs") / F.col("n")))
    free = F.col("n_labels") - 1
    return per_token.join(repos, "repo").where(g > free + 3 * F.sqrt(2 * free)).select("repo", "token")


def label_suggestion_model(prs: DataFrame, k: int = 3, alpha: float = 0.5) -> DataFrame:
    """(id, rank, label_id, score): the k best labels for each test PR."""
    latest = latest_copies(prs).select(
        "id", repo_of("url").alias("repo"), _suggestion_tokens().alias("tokens"),
        F.array_distinct(F.filter(F.col("labels.id"), lambda x: x.isNotNull())).alias("labels"))
    latest = materialize(latest.where(F.size("labels") > 0), "label-examples")
    train, test = latest.where(~is_test()), latest.where(is_test())

    label_n = train.select("repo", F.explode("labels").alias("label_id")).groupBy("repo", "label_id").agg(
        F.count(F.lit(1)).alias("n_l"))
    repos = label_n.groupBy("repo").agg(F.count(F.lit(1)).alias("n_labels"), F.sum("n_l").alias("n_pairs"))
    token_label = materialize(
        train.select("repo", F.explode("labels").alias("label_id"), "tokens")
        .select("repo", "label_id", F.explode("tokens").alias("token"))
        .groupBy("repo", "label_id", "token").agg(F.count(F.lit(1)).alias("c")), "label-tokens")
    telling = materialize(_telling_tokens(token_label, label_n, repos), "label-evidence")

    found = test.select("id", "repo", F.explode("tokens").alias("token")).join(telling, ["repo", "token"]).groupBy("id").agg(
        F.array_sort(F.collect_set("token")).alias("evidence"))
    test = materialize(test.select("id", "repo").join(found, "id", "left").withColumn(
        "evidence", F.coalesce("evidence", F.array().cast("array<string>"))), "label-questions")
    case = ["repo", "evidence"]
    cases = test.select(*case).distinct()

    base = label_n.join(repos, "repo").select(
        "repo", "label_id", F.log((F.col("n_l") + 1.0) / (F.col("n_pairs") + F.col("n_labels"))).alias("prior"),
        F.log(F.lit(alpha) / (F.col("n_l") + 2 * alpha)).alias("absent"))
    bonus = cases.select(*case, F.explode("evidence").alias("token")).join(token_label, ["repo", "token"]).groupBy(
        *case, "label_id").agg(F.sum(F.log(F.col("c") + alpha) - F.lit(math.log(alpha))).alias("bonus"))
    scored = cases.join(base, "repo").join(bonus, [*case, "label_id"], "left").select(
        *case, "label_id",
        (F.col("prior") + F.size("evidence") * F.col("absent") + F.coalesce("bonus", F.lit(0.0))).alias("s"))
    by_case = Window.partitionBy(*case)
    soft = scored.withColumn("score", F.exp(F.col("s") - F.max("s").over(by_case)))
    soft = soft.withColumn("score", F.col("score") / F.sum("score").over(by_case))
    ranked = soft.withColumn("rank", F.row_number().over(by_case.orderBy(F.desc("s"), "label_id")))
    return test.join(ranked.where(F.col("rank") <= k), case).select(
        "id", F.col("rank").cast("int").alias("rank"), "label_id", "score")
