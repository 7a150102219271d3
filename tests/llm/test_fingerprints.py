"""Additive fingerprints: paragraphs in any order, insertion and deletion, likeness."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hubstar.llm import fingerprints as fp

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("ala", "ero", "ino", "umu", "yty", "osa")]


def paragraph(seed: int, words: int = 12) -> str:
    """An invented paragraph."""
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


#: Pairs of invented texts.
PAIRS = {
    "equal": ("\n".join(map(paragraph, range(9))),) * 2,
    "reordered": ("\n".join(map(paragraph, range(9))), "\n".join(map(paragraph, reversed(range(9))))),
    "repeated": ("a\na\nb", "a\nb\nb"),
    "blank line": ("a\n\nb", "a\nb"),
    "half": ("\n".join(map(paragraph, range(200))), "\n".join(map(paragraph, range(100, 300)))),
    "different": ("\n".join(map(paragraph, range(200))), "\n".join(map(paragraph, range(200, 400)))),
    "no spaces": ("é漢字かな交じり文" * 300, "é漢字かな交じり文" * 300 + "x"),
    "empty": ("", "a b c"),
    "missing": (None, ""),
    "long": ("word, " * 300_000, "word, " * 299_999),
}


@pytest.fixture(scope="module")
def pairs(spark):
    rows = spark.createDataFrame([(k, *v) for k, v in PAIRS.items()], "name string, left string, right string")
    prints = fp.fingerprints(rows, {"a": "left", "b": "right"})
    found = prints.select("name", (F.col("a") == F.col("b")).alias("same"), fp.likeness(F.col("a"), F.col("b")).alias("near"))
    return {r["name"]: (r["same"], r["near"]) for r in found.collect()}


def test_equal_multisets_of_paragraphs(pairs):
    assert {name for name, (same, _) in pairs.items() if same} == {"equal", "reordered", "missing"}
    assert all(pairs[n][1] == 1.0 for n in ("equal", "reordered", "missing"))


def test_likeness_is_the_common_share(pairs):
    assert pairs["half"][1] == pytest.approx(0.5, abs=0.25)
    assert pairs["different"][1] < 0.35 < pairs["no spaces"][1]
    assert pairs["empty"][1] == 0.0
    assert all(0 <= near <= 1 for _, near in pairs.values())


def test_insert_and_delete(spark):
    parts = [paragraph(1), "", paragraph(2, 1), "漢字"]
    rows = spark.createDataFrame([("\n".join(parts), "\n".join(parts[:2]), "\n".join(parts[2:]))], "whole string, x string, y string")
    whole, x, y = (fp.fingerprint(F.col(c)) for c in ("whole", "x", "y"))
    assert rows.select(fp.combine(x, y) == whole, fp.remove(whole, x) == y, fp.remove(whole, y) == x).first() == (True,) * 3


def test_texts_and_columns(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1)], "text string, print int")
    found = fp.fingerprints(rows, {"print": "text"}).withColumn("hex", fp.as_text(F.col("print")))
    assert found.columns == ["text", "print", "hex"]
    assert len({r["hex"] for r in found.collect()}) == 1 and len(found.first()["hex"]) == 15 * len(found.first()["print"])
    assert fp.fingerprints(rows.limit(0), {"print": "text"}).count() == 0
