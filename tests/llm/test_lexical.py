"""Ranked lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hubstar.llm import lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, size string"


def counts(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def scored(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(key, c, c.total()) for key, text in docs if (c := counts(text))]
    n, length = len(held), sum(size for *_, size in held)
    frequency = Counter(t for _, c, _ in held for t in c)
    found = []
    for item in {i for i, _ in items if i is not None}:
        own = {t for i, text in items if i == item for t in counts(text)}
        scores = []
        for key, c, size in held:
            m = 10 + 90 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in own & c.keys())
            if score > 0 and key is not None:
                scores.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: frequent and rare words, copies, missing and odd ones."""
    draw = random.Random(2)
    words = [f"w{int(draw.paretovariate(0.6)) % 500}" for _ in range(4000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(200)]  # many copies
    return [*docs, (2000, None), (2001, ""), (2002, "-- \x00 !"), (2003, "Élan w1,W2"), (2003, "w7"), (None, docs[3][1]), (2004, "w3 " * 50_000)]


ITEMS = [(1, "w1 w2, W2 w9 w44"), (2, "w3"), (2, "w3"), (2, "w5 w6"), (3, None), (4, "unheard"), (5, "élan"), (None, "w1"),
         (6, " ".join(f"w{i}" for i in range(300)))]


@pytest.mark.parametrize("bucket, block", [(4096, 1 << 20), (7, 3)])
def test_best_documents(spark, texts, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical, "BUCKET", bucket)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    docs = spark.createDataFrame([(*t, "clash") for t in texts], DOCS)
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, rank int")
    assert sorted(map(tuple, lexical.ranked_documents(docs, items, k=5).collect())) == scored(texts, ITEMS, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.ranked_documents(docs, items).count() == 0
    assert lexical.ranked_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_bounds_keep_every_good_document():
    draw = np.random.default_rng(4)
    impacts = draw.integers(0, 4, (50, 9)) * draw.integers(1, 900_000, (50, 9))
    weights = np.sort(draw.integers(1, 9000, 9))[::-1].astype(np.int64)
    held = [np.flatnonzero(row) for row in impacts]
    bucket = lexical.Bucket({
        "keys": np.arange(50).tobytes(), "lengths": np.sqrt((impacts.astype(float) ** 2) @ weights).tobytes(),
        "sizes": np.array([len(h) for h in held]).tobytes(), "terms": np.concatenate(held).astype(np.int32).tobytes(),
        "impacts": np.concatenate([row[h] for row, h in zip(impacts, held, strict=True)]).tobytes()})
    scores = impacts @ weights
    for floor in (1, int(np.sort(scores)[-5]), int(scores.max()), int(scores.max()) + 1):
        keys, found = bucket.best(np.arange(9), weights, floor, 50)
        assert sorted(keys) == np.flatnonzero(scores >= floor).tolist() and (found == scores[keys]).all()
