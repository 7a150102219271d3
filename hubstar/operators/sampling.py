"""Exact stratified sampling without sorting whole strata.

``sample_per_group`` picks exactly ``ceil(n * fraction)`` of the ``n``
distinct ids of every group, uniformly without replacement, reproducibly for
a seed. Each id gets a pseudo-random key (a seeded 64-bit hash), and a group's
sample is the ids with the smallest keys. Instead of ranking a whole group
(one task sorting a hot group), keys are bucketed by their top bits; bucket
counts per group are a small partial aggregate, a running sum over the
buckets finds the bucket holding the cut, every id below it is taken, and
only that single bucket (about 1/``buckets`` of the group) is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, key: str, fraction: float, seed: int,
                     buckets: int = 4096) -> DataFrame:
    """(key, group) rows: the sampled ids of every group. ``df`` holds distinct (key, group) pairs."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    h = F.xxhash64(F.col(key), F.lit(seed))
    keyed = df.select(key, group, h.alias("h"))
    keyed = keyed.withColumn("bucket", F.floor((F.col("h") / F.lit(2.0 ** 64) + F.lit(0.5))
                                               * F.lit(buckets)).cast("int"))
    per_bucket = keyed.groupBy(group, "bucket").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy("bucket")
    cum = per_bucket.select(
        group, "bucket", "n",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    ).withColumn("want", F.ceil(F.col("total") * F.lit(fraction)))
    cut = cum.where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("n") < F.col("want")))
    cut = cut.select(group, F.col("bucket").alias("cut_bucket"),
                     (F.col("want") - (F.col("upto") - F.col("n"))).alias("take"))
    joined = keyed.join(cut, group)
    below = joined.where(F.col("bucket") < F.col("cut_bucket"))
    edge = joined.where(F.col("bucket") == F.col("cut_bucket"))
    rank = Window.partitionBy(group).orderBy("h", key)
    edge = edge.withColumn("r", F.row_number().over(rank)).where(F.col("r") <= F.col("take"))
    return below.select(key, group).unionByName(edge.select(key, group))
