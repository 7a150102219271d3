"""Exact search for the largest inner products, with vectors in the order of their length.

An inner product is at most the product of the two lengths (Cauchy-Schwarz),
so the longest vectors come first: once a query has k scores that no shorter
vector can reach, the rest need no look. Vectors are rotated to the singular
directions of the table, which put most of their length into the first
coordinates. The sum over these, plus the product of the lengths of what
remains, bounds the whole product at a part of its cost.

Both sides are cut into blocks: candidates by length, queries as they come.
The longest vectors give each query a first set of scores; each block of
candidates is then compared with the blocks of queries that it could still
improve. A block is one row with a matrix, so Spark moves few large rows, and
no task holds more than one block of each side.

Scores are exact: vectors have integer components, and bounds only ever
exclude pairs that lie below a score by more than rounding could explain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.session import materialize

#: Rows of a block of candidates and of a block of queries.
BLOCK, QUERY_BLOCK = 4096, 1024

#: Part of the squared length that the rotated head of the vectors holds.
HEAD = 0.8


def quantized(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, or null if the vector or a component is null or not finite."""
    doubles = F.transform(embedding, lambda x: x.cast("double"))
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


def _matrix(rows: pa.Array) -> np.ndarray:
    """A list array of equally long vectors as a matrix."""
    return np.asarray(rows.flatten()).reshape(len(rows), -1).astype(np.float64)


def gram_matrix(vectors: DataFrame, dims: int) -> np.ndarray:
    """Sum of the outer products of all vectors: dims x dims numbers, whatever the number of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            m = _matrix(batch.column("vector"))
            total += m.T @ m
        i = np.arange(dims * dims)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(total.ravel())], ["i", "x"])

    cells = vectors.select("vector").mapInArrow(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x"))
    out = np.zeros(dims * dims)
    for row in cells.collect():  # bounded by the dimension
        out[row["i"]] = row["x"]
    return out.reshape(dims, dims)


def _best(scores: np.ndarray, ids: np.ndarray, k: int, unique: bool) -> np.ndarray:
    """Places of the k highest scores of different ids, ties to the smaller id. ``unique``: no id repeats."""
    if unique and len(scores) > k:
        least = np.partition(scores, -k)[-k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, key, score): for each key with a row where ``queries`` holds, the k other keys of highest score.

    The score is the inner product of the vectors' quantized components. Equal
    scores rank by the smaller key. Rows with equal keys count as one that has
    all their vectors, and two keys score by their best pair. Vectors that are null, empty, of another dimension than
    most, or hold a null or non-finite component take no part, nor do null
    keys. Fewer than k others give as many ranks.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), quantized(vectors[vector], scale).alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where("id IS NOT NULL AND size(vector) > 0")
    rows = materialize(rows, "search-vectors")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = common["n"] if common else 1
    rows = rows.where(F.size("vector") == dims)
    spread, directions = np.linalg.eigh(gram_matrix(rows, dims))
    directions, spread = directions[:, ::-1], np.cumsum(spread[::-1])
    head = int(np.searchsorted(spread, HEAD * spread[-1])) + 1
    rotation = vectors.sparkSession.sparkContext.broadcast(directions)  # dims x dims

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count = rows.count()
    by_length = rows.select("id", "vector", length.alias("length")).repartitionByRange(
        count // BLOCK + 1, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = by_length.mapInArrow(_blocks(BLOCK), BLOCKS).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks, "search-blocks")
    first = blocks.orderBy(F.desc("longest"), "block").limit(1)
    rest = blocks.join(first.select("block"), "block", "left_anti")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in _compare(row, dims, rotation.value, head, k)], ["query_id", "id", "score"])

    def search(asked: DataFrame, block: DataFrame) -> DataFrame:
        """The best of each block of candidates for each query that the block's longest vector could improve."""
        q = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns))
        met = q.join(block, F.col("longest") >= F.col("q_reach"))  # a few large rows on either side
        return met.repartition(F.col("q_least_id"), F.col("least_id")).select(
            "q_ids", "q_matrix", "q_floors", "ids", "matrix").mapInArrow(compare, FOUND)

    asks = rows.where("asks").select("id", "vector").distinct().select("id", "vector", length.alias("length"), F.lit(float("-inf")).alias("floor"))
    seeds = search(asks.mapInArrow(_blocks(QUERY_BLOCK), BLOCKS), first)
    seeds = materialize(seeds.groupBy("query_id", "id").agg(F.max("score").alias("score")), "search-seeds")
    floors = seeds.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("kth"))
    ready = asks.join(floors, asks["id"] == floors["query_id"], "left").select(
        "id", "vector", "length", F.coalesce(F.col("kth").cast("double"), "floor").alias("floor"))
    # Queries that few blocks can improve share blocks, so one that needs all does not hold up others.
    ready = ready.repartitionByRange(count // 50 // QUERY_BLOCK + 1, F.col("floor") / F.col("length"), "id")
    more = search(materialize(ready.mapInArrow(_blocks(QUERY_BLOCK), BLOCKS), "search-queries"), rest)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = seeds.union(more).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


BLOCKS = "least_id long, longest double, reach double, ids binary, matrix binary, floors binary"
FOUND = "query_id long, id long, score long"


def _blocks(size: int):
    """A function that turns rows of (id, vector, length[, floor]) into rows of up to ``size`` vectors each.

    reach is the length that a vector needs to give any of the block's queries
    a score of at least its floor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                ids, length = np.asarray(part.column("id")), np.asarray(part.column("length"))
                floor = np.asarray(part.column("floor")) if "floor" in batch.schema.names else np.full(len(ids), -np.inf)
                reach = np.where(floor > 0, floor / np.maximum(length, 1e-300), -np.inf).min() * (1 - 1e-9)
                values = [ids.min(), length.max(), reach, ids.astype("<i8").tobytes(),
                          _matrix(part.column("vector")).astype("<f8").tobytes(), floor.astype("<f8").tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v]) for v in values], ["least_id", "longest", "reach", "ids", "matrix", "floors"])
    return run


def _compare(row: dict, dims: int, rotation: np.ndarray, head: int, k: int) -> tuple[np.ndarray, ...]:
    """(query ids, ids, scores) of up to k candidates of a block for each query of another."""
    q_ids, ids = np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
    q, c = (np.frombuffer(row[m], "<f8").reshape(-1, dims) for m in ("q_matrix", "matrix"))
    floor = np.frombuffer(row["q_floors"], "<f8")
    unique = len(np.unique(ids)) == len(ids)
    q_turned, c_turned = q @ rotation, c @ rotation
    q_rest, c_rest = (np.sqrt((m[:, head:] ** 2).sum(1)) for m in (q_turned, c_turned))
    found: list[tuple[np.ndarray, ...]] = []
    for i in range(0, len(q), 128):
        part = slice(i, i + 128)
        bound = q_turned[part, :head] @ c_turned[:, :head].T + np.outer(q_rest[part], c_rest)
        slack = 1e-9 * np.outer(np.linalg.norm(q[part], axis=1), np.linalg.norm(c, axis=1)) + 1e-6
        near = bound + slack >= floor[part, None]
        some = np.flatnonzero(near.any(0))
        scores = q[part] @ c[some].T  # whole numbers, exact below 2 ** 53
        near = near[:, some] & (ids[some] != q_ids[part, None])
        for j in np.flatnonzero(near.any(1)):
            at = np.flatnonzero(near[j])
            best = at[_best(scores[j, at], ids[some[at]], k, unique)]
            found.append((np.full(len(best), q_ids[i + j]), ids[some[best]], scores[j, best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
