"""Model quality on held-out PRs (ids divisible by five) of the largest table set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hubstar import jobs
from hubstar.plans.current import latest_copies
from tests.conftest import data_dir


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def big():
    return data_dir("sf0.1")


def test_merge_outcome_auc(spark, big):
    prs = spark.read.parquet(f"{big}/pull_requests.parquet")
    truth = latest_copies(prs).select("id", "merged")
    rows = jobs.merge_outcome_model(spark, big).join(truth, "id").collect()
    labels = [int(bool(r["merged"])) for r in rows]
    assert min(sum(labels), len(labels) - sum(labels)) >= 100
    assert all(0.0 <= r["p_merged"] <= 1.0 for r in rows)
    assert all(r["id"] % 5 == 0 for r in rows)
    assert _auc(labels, [r["p_merged"] for r in rows]) >= 0.65


def test_label_suggestions_hit_rate(spark, big):
    prs = spark.read.parquet(f"{big}/pull_requests.parquet")
    truth = latest_copies(prs).select("id", F.col("labels.id").alias("ids"))
    sugg = jobs.label_suggestion_model(spark, big)
    rows = sugg.collect()
    by_pr = {}
    for r in rows:
        by_pr.setdefault(r["id"], []).append(r)
    for rs in by_pr.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 3
        assert all(0 <= r["score"] <= 1 for r in rs)
        assert all(a["score"] >= b["score"] for a, b in zip(rs, rs[1:]))
    top = sugg.where("rank = 1").join(truth, "id").select(F.array_contains("ids", F.col("label_id")).alias("hit"))
    hits = [r["hit"] for r in top.collect()]
    assert len(hits) >= 100 and sum(hits) / len(hits) >= 0.33
