"""Generic operators against brute-force Python versions on small inputs the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubstar.functions.text import issue_references
from hubstar.operators.graph import connected_components, stationary_rank
from hubstar.operators.latest import latest_per_key, latest_rows, latest_values
from hubstar.operators.ranks import medians, nearest_rank_percentiles, values_at_ranks
from hubstar.operators.sampling import sample_per_group
from hubstar.operators.similarity import similar_set_pairs
from hubstar.session import materialize, settled, working_tables


def _components(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    n = 60
    # A long path (needs many label-propagation rounds), random extra edges, a self-loop, repeats.
    edges = [(i, i + 1) for i in range(0, 25)] + [(rnd.randrange(n), rnd.randrange(n)) for _ in range(20)]
    edges += [(40, 40), (3, 2), (2, 3)]
    v = spark.createDataFrame([(i,) for i in range(n)], "vertex long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == _components(n, edges)


def _pagerank(n, edges, d=0.85):
    out = {}
    for s, t in set(edges):
        if s != t:
            out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[v] for v in range(n) if v not in out)
        nxt += d * dangling / n
        for s, ts in out.items():
            for t in ts:
                nxt[t] += d * r[s] / len(ts)
        if np.abs(nxt - r).sum() < 1e-15:
            break
        r = nxt
    return r


def test_stationary_rank_matches_power_iteration(spark):
    rnd = random.Random(5)
    n = 40
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(70)] + [(1, 2), (2, 1), (7, 7)]
    v = spark.createDataFrame([(i,) for i in range(n)], "vertex long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["rank"] for r in stationary_rank(v, e).collect()}
    want = _pagerank(n, edges)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for i in range(n):
        assert math.isclose(got[i], want[i], rel_tol=1e-6, abs_tol=1e-12)


def test_sample_per_group_exact_sizes_and_reproducible(spark):
    rows = [(i, "hot") for i in range(5000)] + [(10_000 + i, "warm") for i in range(250)] + [(20_000, "one")]
    df = spark.createDataFrame(rows, "id long, g string")
    s1 = sample_per_group(df, "g", "id", 0.01, seed=3, buckets=64)
    counts = {r["g"]: r["count"] for r in s1.groupBy("g").count().collect()}
    assert counts == {"hot": 50, "warm": 3, "one": 1}
    s2 = sample_per_group(df, "g", "id", 0.01, seed=3, buckets=64)
    assert sorted(s1.collect()) == sorted(s2.collect())
    s3 = sample_per_group(df, "g", "id", 0.01, seed=4, buckets=64)
    assert sorted(s1.collect()) != sorted(s3.collect())
    assert s1.select("id").distinct().count() == s1.count()


def test_latest_per_key_orders_nulls_lowest_and_breaks_ties_by_row(spark):
    df = spark.createDataFrame([
        (1, None, "z"), (1, 5, "a"), (1, 5, "b"), (2, None, "x"), (2, None, "y"),
    ], "k long, t long, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, "k", [F.col("t")]).collect()}
    assert got == {1: (5, "b"), 2: (None, "y")}


def test_similar_set_pairs_find_true_pairs(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(30)]
    sets = []
    for i in range(120):
        base = rnd.sample(vocab, 6)
        sets.append((i, "r" + str(i % 3), base))
        if i % 4 == 0:
            sets.append((1000 + i, "r" + str(i % 3), base[:5] + ["extra"] if i % 8 == 0 else list(base)))
    sets += [(5000, "r0", []), (5001, "r0", []), (5002, "r1", [])]
    df = spark.createDataFrame(sets, "id long, g string, s array<string>")
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in similar_set_pairs(df, "id", "g", "s", 0.8).collect()}
    want = {}
    for a in sets:
        for b in sets:
            if a[0] < b[0] and a[1] == b[1]:
                sa, sb = set(a[2]), set(b[2])
                j = 1.0 if not sa and not sb else len(sa & sb) / len(sa | sb)
                if j >= 0.8:
                    want[(a[0], b[0])] = j
    assert set(got) <= set(want)
    assert len(set(got) & set(want)) >= 0.9 * len(want)
    for k, j in got.items():
        assert math.isclose(j, want[k])
    assert (5000, 5001) in got


def test_exact_ranks_with_hot_group_and_ties(spark):
    rnd = random.Random(9)
    rows = [("hot", float(rnd.randint(0, 300))) for _ in range(4000)] + [("hot", 77.0)] * 2000  # a value with a third of a group
    rows += [("small", float(x)) for x in (5, 1, 3, 3)] + [("one", 7.5), ("one", None), ("none", None)]
    rows += [(None, float(x)) for x in range(50)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    for g in by:
        by[g].sort()
    size = F.col("size")
    ranks = {"first": F.lit(1), "last": size, "middle": F.floor((size + 1) / 2), "beyond": size + 1}
    got = {(r["g"], r["name"]): r["v"] for r in values_at_ranks(df, "g", "v", ranks).collect()}
    assert got == {(g, name): xs[i - 1] for g, xs in by.items()
                   for name, i in (("first", 1), ("last", len(xs)), ("middle", (len(xs) + 1) // 2))}
    pct = {r["g"]: (r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, "g", "v", [50, 90]).collect()}
    assert pct == {g: (xs[math.ceil(0.5 * len(xs)) - 1], xs[math.ceil(0.9 * len(xs)) - 1]) for g, xs in by.items()}
    med = {r["g"]: r["median"] for r in medians(df, "g", "v").collect()}
    assert med == {g: (xs[len(xs) // 2] if len(xs) % 2 else (xs[len(xs) // 2 - 1] + xs[len(xs) // 2]) / 2)
                   for g, xs in by.items()}
    assert medians(df.limit(0), "g", "v").count() == 0


def test_latest_values_agree_with_whole_rows(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "a", 1), (1, t, "b", 0), (1, None, "z", 9), (2, None, "x", 1), (2, None, "x", 2), (3, t, "p", 5), (3, t, "p", 5),
            (None, t, "n", 1), (None, t, "m", 7)]
    df = spark.createDataFrame(rows, "k long, t timestamp, v string, w long")
    whole = latest_per_key(df, "k", [F.col("t")])
    for values in ({"w": F.col("w")}, {"v": F.col("v"), "w": F.col("w") + 1}):
        got = latest_values(df, "k", F.col("t"), values)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.select("k", *(c.alias(n) for n, c in values.items())).collect()))


@pytest.mark.parametrize("broadcast", [2_000_000, 0])
def test_latest_rows_agree_with_latest_per_key(spark, monkeypatch, broadcast):
    monkeypatch.setattr("hubstar.operators.latest.BROADCAST_KEYS", broadcast)
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "a", 1), (1, t, "b", 0), (1, None, "z", 9), (2, None, "x", 1), (2, None, "x", 2), (3, t, "p", 5), (3, t, "p", 5),
            (None, t, "n", 1), (None, t, "m", 7), (4, None, "q", 1), (5, t, "r", 1), (5, t + dt.timedelta(1), None, 2)]
    df = spark.createDataFrame(rows, "k long, t timestamp, v string, w long")
    for some in (df, df.where("k > 3"), df.where("k IS NULL"), df.limit(0)):
        got, want = latest_rows(some, "k", [F.col("t")]), latest_per_key(some, "k", [F.col("t")])
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_other_columns_are_read_only_for_ties_that_matter(spark):
    t = dt.datetime(2024, 1, 1)
    unread = lambda rows: spark.createDataFrame(rows, "k long, t timestamp, w long").withColumn(
        "body", F.raise_error(F.lit("read")).cast("string"))
    repeats = unread([(1, t, 1), (1, t, 1), (2, t, 3), (2, None, 4)])
    assert sorted(map(tuple, latest_values(repeats, "k", F.col("t"), {"w": F.col("w")}).collect())) == [(1, 1), (2, 3)]
    with pytest.raises(Exception, match="read"):
        latest_values(unread([(1, t, 1), (1, t, 2)]), "k", F.col("t"), {"w": F.col("w")}).collect()


def test_working_tables_last_as_long_as_their_block(spark):
    with working_tables(spark):
        inner = materialize(spark.range(3), "inner")
        kept = settled(inner.selectExpr("sum(id) AS total"), "kept")
        assert inner.count() == 3
    assert kept.first()["total"] == 3
    with pytest.raises(Exception):
        spark.read.parquet(inner.inputFiles()[0])


def test_rank_gathers_no_table_on_the_driver(spark):
    # A ring with a tail, so that every round has something to pass on.
    edges = spark.createDataFrame([(i, (i + 1) % 5) for i in range(5)] + [(4, 5)], "src long, dst long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        ranks = {r["vertex"]: r["rank"] for r in stationary_rank(spark.range(6).toDF("vertex"), edges, tolerance=1e-5).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert np.allclose([ranks[i] for i in range(6)], _pagerank(6, [(i, (i + 1) % 5) for i in range(5)] + [(4, 5)]), atol=1e-4)


def test_rank_that_does_not_converge_raises(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src long, dst long")
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "vertex long")
    with pytest.raises(RuntimeError):
        stationary_rank(vertices, edges, max_rounds=2)


def test_references_around_long_runs(spark):
    # Invented bodies: each run of name characters is far longer than any name.
    run = "-" * 1_000_000
    bodies = [run, f"{run}#1", f"{run} closes #2", f"{run}closes a/b#3", f"a/{run} #4", f"{run[:90]}/b#5"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r["i"]: [tuple(x) for x in r["refs"]] for r in df.select("i", issue_references("body").alias("refs")).collect()}
    assert got == {0: [], 1: [("", "", "1")], 2: [("closes", "", "2")], 3: [("closes", "a/b", "3")], 4: [("", "", "4")],
                   5: [("", f"{run[:90]}/b", "5")]}
