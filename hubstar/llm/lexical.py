"""Rank documents for short texts by their shared words, exactly, by order of the documents' lengths.

A document is a vector with a coordinate for each term that it holds: the
term's impact, which grows with its occurrences and falls with the document's
number of terms. An item's vector has the weights of its terms, larger for
rarer ones. The score is their inner product.

Documents are sorted by the length of their vectors and cut into buckets, each
one row with a sparse matrix. An inner product is at most the product of both
lengths (Cauchy-Schwarz), so a bucket is skipped for every item whose k-th best
score its longest vector cannot reach. Inside a bucket, the item's heaviest
coordinates are summed first. What the others could add is at most the product
of the remaining lengths, and documents that stay below the k-th best score
even so are dropped. The scores of all others are computed in integers.

Only terms of the items take up space, and the items are taken in blocks of
bounded size, each against all documents. So no term is ever a key that rows
are shuffled by, and frequent terms are no burden for any one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import slices, text_column
from hubstar.session import materialize

#: Terms of all items of a block, which executors hold at once; an item is never split.
BLOCK_TERMS = 1 << 20

#: Documents and coordinates of a bucket, at most.
BUCKET, BUCKET_TERMS = 4096, 1 << 20

#: Part of an item's weight in the coordinates that are summed first.
FOCUS = 0.6

#: What bytes of UTF-8 text become: letters in lower case, digits and all beyond ASCII stay, others part terms.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return text.translate(_FOLD).split()


def item_blocks(items: DataFrame, item: str, text: str) -> Iterator[dict[object, list[bytes]]]:
    """The distinct terms of each item, in blocks of about ``BLOCK_TERMS`` terms. Rows with one id are one item."""
    kind = items.schema[item].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [list(set(terms(t))) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(rows)), pa.array([t for f in found for t in f], pa.binary())], ["item", "term"])

    pairs = items.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), text_column(items, text).alias("text"))
    pairs = pairs.mapInArrow(run, f"item {kind}, term binary").distinct().orderBy("item", "term")
    block: dict[object, list[bytes]] = {}
    size = 0
    for row in pairs.toLocalIterator():
        if size >= BLOCK_TERMS and row["item"] not in block:
            yield block
            block, size = {}, 0
        block.setdefault(row["item"], []).append(bytes(row["term"]))
        size += 1
    if block:
        yield block


def _counted_terms(docs: DataFrame, key: str, text: str, places: dict[bytes, int]) -> DataFrame:
    """(key, size, term, times) of every document with a term: its number of terms, and which of ``places`` how often."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            rows = []
            for k, t in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                words = terms(t)
                if words:
                    counts = Counter(filter(known.__contains__, words))
                    rows.append((k, len(words), np.fromiter(map(known.get, counts), np.int32, len(counts)).tobytes(),
                                 np.fromiter(counts.values(), np.int64, len(counts)).tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["key", "size", "term", "times"])

    return docs.select(docs[key].cast("long").alias("key"), text_column(docs, text).alias("text")).mapInArrow(
        run, "key long, size long, term binary, times binary")


def _document_frequencies(counted: DataFrame, n: int) -> np.ndarray:
    """How many documents hold each of the ``n`` terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("term").to_pylist()), np.int32)
            total += np.bincount(held, minlength=n)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = np.zeros(n, np.int64)
    sums = counted.select("term").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # at most the terms of a block
        found[row["term"]] = row["n"]
    return found


def _buckets(counted: DataFrame, weights: np.ndarray, documents: int, words: int) -> DataFrame:
    """Documents with their impacts, from the longest vector to the shortest, a few thousand to a row.

    Coordinates are scaled by the root of the terms' weights, which leaves
    inner products as they are and gives common terms little part in lengths.
    """
    weigh = counted.sparkSession.sparkContext.broadcast(weights)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, impacts = [], []
            for n, term, times in zip(*(batch.column(c).to_pylist() for c in ("size", "term", "times")), strict=True):
                tf = np.frombuffer(times, np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // words))
                impacts.append(impact.tobytes())
                lengths.append(math.sqrt(weigh.value[np.frombuffer(term, np.int32)] @ impact.astype(np.float64) ** 2))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("term"), pa.array(impacts, pa.binary()),
                                              pa.array(lengths, pa.float64())], ["key", "term", "impact", "length"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(t) // 4 for t in batch.column("term").to_pylist()], np.int64)
            first = 0
            while first < len(sizes):
                fit = int(np.searchsorted(np.cumsum(sizes[first:first + BUCKET]), BUCKET_TERMS, "right"))
                part = batch.slice(first, max(fit, 1))
                lengths = np.asarray(part.column("length"))
                values = [lengths[0], np.asarray(part.column("key")).tobytes(), lengths.tobytes(),
                          sizes[first:first + part.num_rows].tobytes(), b"".join(part.column("term").to_pylist()),
                          b"".join(part.column("impact").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v]) for v in values], ["longest", "keys", "lengths", "sizes", "terms", "impacts"])
                first += part.num_rows

    vectors = counted.where("key IS NOT NULL AND length(term) > 0").mapInArrow(
        measured, "key long, term binary, impact binary, length double").where("length > 0")
    ordered = vectors.repartitionByRange(F.desc("length"), "key").sortWithinPartitions(F.desc("length"), "key")
    return ordered.mapInArrow(
        packed, "longest double, keys binary, lengths binary, sizes binary, terms binary, impacts binary")


class Bucket:
    """The documents of one row of ``_buckets``, ready to be searched."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.squares = np.frombuffer(row["lengths"]) ** 2
        held, impacts = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["impacts"], np.int64)
        order = np.argsort(held, kind="stable")
        self.held, self.impacts = held[order], impacts[order]
        self.documents = np.repeat(np.arange(len(self.keys)), np.frombuffer(row["sizes"], np.int64))[order]

    def postings(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents, impacts and weights of the entries of some terms."""
        begin, end = np.searchsorted(self.held, terms), np.searchsorted(self.held, terms, "right")
        at = np.concatenate([np.arange(b, e) for b, e in zip(begin, end, strict=True)]) if len(terms) else np.zeros(0, int)
        return self.documents[at], self.impacts[at], np.repeat(weights, end - begin)

    def best(self, terms: np.ndarray, weights: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the k best documents for an item, its heaviest terms first, with a score of ``floor`` or more."""
        n = len(self.keys)
        focus = int(np.searchsorted(np.cumsum(weights), FOCUS * weights.sum())) + 1
        heavy = self.postings(terms[:focus], weights[:focus])
        light = self.postings(terms[focus:], weights[focus:])
        parts = heavy[1] * heavy[2].astype(np.float64)
        known = np.bincount(heavy[0], parts, n)
        rest = np.maximum(self.squares - np.bincount(heavy[0], parts * heavy[1], n), 0)
        bound = known + np.sqrt(weights[focus:].sum() * rest)
        near = bound * (1 + 1e-9) + 1 >= floor
        documents, impacts, weigh = (np.concatenate(c) for c in zip(heavy, light, strict=True))
        some = near[documents]
        documents, products = documents[some], impacts[some] * weigh[some]
        if not len(documents):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(documents, kind="stable")
        documents, products = documents[order], products[order]
        first = np.flatnonzero(np.diff(documents, prepend=-1))
        scores, keys = np.add.reduceat(products, first), self.keys[documents[first]]
        good = np.flatnonzero(scores >= max(floor, 1))
        best = good[np.lexsort((keys[good], -scores[good]))[:k]]
        return keys[best], scores[best]


def _search(buckets: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray, k: int) -> DataFrame:
    """(item, key, score): up to k documents of each bucket for each item, none of which scores below its floor."""
    asked = buckets.sparkSession.sparkContext.broadcast((items, floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least = asked.value
        least = least.copy()  # rises as this task finds k better documents for an item
        reach = np.sqrt([weights.sum() for _, weights in items])
        tops = [np.zeros(0, np.int64)] * len(items)
        for batch in batches:
            for row in batch.to_pylist():
                found = [(np.zeros(0, np.int64),) * 3]
                asking = np.flatnonzero(reach * row["longest"] * (1 + 1e-9) + 1 >= least)
                bucket = Bucket(row) if len(asking) else None
                for i in asking:
                    keys, scores = bucket.best(*items[i], int(least[i]), k)
                    found.append((np.full(len(keys), i), keys, scores))
                    tops[i] = np.sort(np.concatenate([tops[i], scores]))[-k:]
                    if len(tops[i]) == k:
                        least[i] = max(least[i], tops[i][0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["item", "key", "score"])

    return buckets.mapInArrow(run, "item long, key long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, key, score): for each item, the k documents of highest score above zero, ties by the smaller key.

    With N documents that have a term, L terms in all of them, n in one, df
    documents that hold a term and tf times in one of them, a term weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``, its impact is ``10**9 tf //
    (1000 tf + 8m)`` with ``m = 10 + 90nN // L``, and a score sums weight times
    impact over an item's distinct terms.

    Null texts have no terms. Documents without a key count towards N, L and
    df, but are not returned; each row of a repeated key ranks by itself. Items
    without an id or without known terms have no rows, and rows with one id are
    one item. Empty tables give no rows.
    """
    spark = docs.sparkSession
    kind = items.schema[item].dataType.simpleString()
    results = []
    for block in item_blocks(items, item, item_text):
        vocabulary = sorted({t for ts in block.values() for t in ts})
        places = {t: i for i, t in enumerate(vocabulary)}
        counted = materialize(_counted_terms(docs, key, text, places), "counted-terms")
        documents, words = counted.agg(F.count("size"), F.sum("size")).first()
        if not documents:
            break
        held = _document_frequencies(counted, len(places))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in held], np.int64)
        vectors = []
        for ts in block.values():
            own = np.array([places[t] for t in ts])
            own = own[(held[own] > 0) & (weights[own] > 0)]
            own = own[np.argsort(-weights[own], kind="stable")]
            vectors.append((own, weights[own]))
        buckets = materialize(_buckets(counted, weights, documents, words), "document-buckets")
        # The longest vectors give each item a first score to beat, before all tasks start on the rest.
        longest = F.col("longest") >= F.lit(buckets.agg(F.max("longest")).first()[0] or 0.0)
        first = materialize(_search(buckets.where(longest), vectors, np.ones(len(vectors), np.int64), k), "first-ranks")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        floors = np.ones(len(vectors), np.int64)
        for row in first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).collect():  # one an item
            floors[row["item"]] = row["score"]
        found = first.union(_search(buckets.where(~longest), vectors, floors, k))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(block)), f"item long, name {kind}")
        results.append(ranked.join(names, "item").select(
            F.col("name").alias(item), "rank", F.col("key").alias(key), "score"))
    empty = spark.createDataFrame([], f"`{item}` {kind}, rank int, `{key}` long, score long")
    return reduce(DataFrame.union, results) if results else empty


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
