"""Graph algorithms as iterative DataFrame jobs.

Vertices are long ids; edges are (src, dst) pairs. Each iteration is a few
joins and partial-aggregating group-bys, and every iteration's result is
written as a table in the session's shared checkpoint folder and read back,
so lineage stays short, each round is computed once, and a lost executor
only costs the current iteration.

* ``connected_components``: the alternating large-star / small-star
  algorithm of Kiveris et al., "Connected Components in MapReduce and
  Beyond" (SoCC 2014), which converges in O(log n) rounds; each component is
  labelled with its smallest vertex.
* ``stationary_rank``: the PageRank vector with uniform teleport and dangling
  mass spread uniformly. It uses the linear form r = s * (I - d M^T)^-1 1,
  with s fixed by normalisation, so each iteration needs no global
  dangling-mass scalar and the iteration is exact after as many rounds as the
  longest path in an acyclic reference graph. A round passes on only what the
  one before added, so it touches ever fewer vertices, and its joins never
  gather a side on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hubstar.session import materialize, work_dir


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self-loops and repeats removed."""
    e = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    return e.where(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(F.col("b").alias("x"), F.col("a").alias("y")))
    m = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return both.where(F.col("y") > F.col("x")).join(m, "x").select(
        F.col("y").alias("a"), F.col("m").alias("b"))


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    to_min = e.join(m, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
    self_to_min = m.select(F.col("a"), F.col("m").alias("b"))
    out = to_min.unionByName(self_to_min)
    return out.where(F.col("a") != F.col("b")).distinct()


def _digest(e: DataFrame) -> tuple:
    """Size and hash of a set of distinct edges, equal for equal sets whatever their order."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component) for every vertex; component is the smallest vertex it connects to.

    ``vertices`` has a long column ``vertex``; ``edges`` has long ``src`` and ``dst``.
    """
    e = materialize(_normalised(edges), "components-edges")
    before = _digest(e)
    for _ in range(max_rounds):
        e = materialize(_small_star(_large_star(e)), "components-edges")
        after = _digest(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = e.groupBy("a").agg(F.min("b").alias("component"))
    return vertices.join(parent, vertices["vertex"] == parent["a"], "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"))


def stationary_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                    tolerance: float = 1e-12, max_rounds: int = 200) -> DataFrame:
    """(vertex, rank): PageRank with teleport (1-d)/N and dangling mass spread over all vertices.

    Solves y = 1 + d M^T y (M row-normalised over vertices with out-edges) as
    the sum of (d M^T)^k 1, one power per round, then rank = y / sum(y).
    Iteration stops when no vertex, all of which have y >= 1, gains
    ``tolerance`` or more.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = e.join(outdeg.hint("merge"), "src").select("src", "dst", (F.lit(damping) / F.col("outdeg")).alias("w"))
    weighted = materialize(weighted.join(vertices.select(F.col("vertex").alias("dst")).hint("merge"), "dst", "left_semi"), "rank-edges")
    spark, gains = vertices.sparkSession, work_dir(vertices.sparkSession, "rank-gains")
    schema = "vertex long, y double"
    vertices.select("vertex", F.lit(1.0).alias("y")).write.parquet(f"{gains}/round=0")
    for i in range(1, max_rounds + 1):
        last = spark.read.schema(schema).parquet(f"{gains}/round={i - 1}")
        gain = weighted.join(last.hint("merge"), F.col("src") == F.col("vertex")).groupBy("dst").agg(
            F.sum(F.col("w") * F.col("y")).alias("y"))
        most = Observation()
        gain.select(F.col("dst").alias("vertex"), "y").observe(most, F.max("y").alias("y")).write.parquet(f"{gains}/round={i}")
        if (most.get.get("y") or 0.0) < tolerance:
            break
    else:
        raise RuntimeError(f"the rank did not converge in {max_rounds} rounds")
    y = materialize(spark.read.schema(schema).parquet(f"{gains}/round=*").groupBy("vertex").agg(F.sum("y").alias("y")), "rank-values")
    total = y.agg(F.sum("y").alias("t")).first()["t"]
    return y.select("vertex", (F.col("y") / F.lit(total)).alias("rank"))
