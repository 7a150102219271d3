"""Finding pairs of similar sets with MinHash locality-sensitive hashing.

Identical sets are collapsed first: members are keyed by (group, set
fingerprint), and LSH runs over the distinct sets only, so a group with
thousands of copies of one title costs one signature, not thousands, and
its pairs are never repeated once per band. Each distinct set gets
``bands * rows`` MinHash values (min of seeded 64-bit hashes of its
elements, computed with JVM higher-order functions). Sets sharing all
``rows`` values of any band within the same group become candidates through
an equi-join on (group, band, band hash); candidates are verified with the
exact Jaccard similarity, so every returned pair is a true pair. With 20
bands of 5 rows a pair at Jaccard 0.8 is missed with probability about
3e-4. Finally set pairs expand to member pairs: members of one set pair with
each other (Jaccard 1), and members of two similar sets pair across them.
Empty sets have no MinHash; two empty sets count as Jaccard 1, which the
same-set expansion covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _jaccard(a: str, b: str) -> F.Column:
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.array_union(F.col(a), F.col(b)))
    return F.when(union == 0, F.lit(1.0)).otherwise(inter / union)


def similar_set_pairs(sets: DataFrame, key: str, group: str, elements: str, threshold: float,
                      bands: int = 20, rows: int = 5) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b in the same group and Jaccard >= threshold.

    ``sets`` has one row per ``key`` with an array of ``elements``.
    """
    n = bands * rows
    normal = F.array_sort(F.array_distinct(F.coalesce(F.col(elements), F.array())))
    members = sets.select(F.col(key).alias("k"), F.col(group).alias("g"), normal.alias("s"))
    # Set identity: two independent 64-bit hashes of (group, sorted elements).
    members = members.withColumn("sid", F.struct(
        F.xxhash64("g", "s").alias("h1"), F.xxhash64(F.lit("second"), "g", "s").alias("h2")))
    distinct_sets = members.groupBy("sid").agg(F.first("g").alias("g"), F.first("s").alias("s"))

    signature = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.array_min(F.transform("s", lambda w: F.xxhash64(w, i))))
    signed = distinct_sets.where(F.size("s") > 0).select("sid", "g", signature.alias("sig"))
    banded = signed.select("sid", "g", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bh"))
    left = banded.select(F.col("sid").alias("sa"), "g", "band", "bh")
    right = banded.select(F.col("sid").alias("sb"), "g", "band", "bh")
    cands = left.join(right, ["g", "band", "bh"]).where(F.col("sa") < F.col("sb"))
    cands = cands.select("sa", "sb").distinct()
    ea = distinct_sets.select(F.col("sid").alias("sa"), F.col("s").alias("set_a"))
    eb = distinct_sets.select(F.col("sid").alias("sb"), F.col("s").alias("set_b"))
    similar = cands.join(ea, "sa").join(eb, "sb").select(
        "sa", "sb", _jaccard("set_a", "set_b").alias("jaccard"))
    similar = similar.where(F.col("jaccard") >= F.lit(threshold))

    ma = members.select(F.col("sid").alias("sa"), F.col("k").alias("ka"))
    mb = members.select(F.col("sid").alias("sb"), F.col("k").alias("kb"))
    across = similar.join(ma, "sa").join(mb, "sb").select(
        F.least("ka", "kb").alias("id_a"), F.greatest("ka", "kb").alias("id_b"), "jaccard")
    same_a = members.select("sid", F.col("k").alias("id_a"))
    same_b = members.select("sid", F.col("k").alias("id_b"))
    within = same_a.join(same_b, "sid").where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "id_b", F.lit(1.0).alias("jaccard"))
    return across.unionByName(within.where(F.lit(1.0) >= F.lit(threshold)))
