"""Near-duplicate documents by SimHash, found with an inverted index on byte positions.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three of their eight bytes, so they share at least five bytes at the same
positions. The index lists fingerprints by such positional bytes. One byte has
only 256 values, and its lists would grow with the corpus; so entries are
combinations of three positions, chosen as all triples within the first four
and within the last four bytes. Any five positions include one of these eight
triples whole. For each pair that meets in a list the shared positional bytes
are tallied, pairs below five are dropped, and the rest are verified by their
differing bits.

The index holds distinct fingerprints, so any number of equal copies is one
entry, and slightly different copies of one text can only add the few
fingerprints near its own. Lists therefore stay short however often a text is
repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubstar.llm.batches import slices, text_column
from hubstar.operators.graph import connected_components
from hubstar.session import materialize, numbered

#: Positional bytes of an index entry: every triple within either half.
TRIPLES = [t for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for t in combinations(half, 3)]


def simhash(text: str, shingle: int = 3) -> bytes:
    """The 64-bit fingerprint of a text as eight bytes, the highest first.

    Each run of ``shingle`` words, in lower case and joined by spaces, is
    hashed with XXH64 (seed 42); a bit is set if more than half of the hashes
    have it. Fewer words give one run; no words give zero.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes, both deal with ASCII alone
    if not words:
        return bytes(8)
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(r), 42) for r in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].astype(">u8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int32)
    return np.packbits(counts * 2 > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint) of every row, the fingerprint as a signed long. A null text counts as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = b"".join(simhash(t, shingle) for t in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], ["key", "fingerprint"])

    return docs.select(docs[key].cast("long").alias("key"), text_column(docs, text).alias("text")).mapInArrow(
        run, "key long, fingerprint long")


def _shared_bytes(x: Column) -> Column:
    """How many of the eight bytes of ``x``, the difference of two fingerprints, are zero."""
    return sum((F.shiftrightunsigned(x, 8 * i).bitwiseAND(255) == 0).cast("int") for i in range(8))


def links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """(src, dst), src < dst: distinct fingerprints of ``prints`` that differ in at most ``bits`` (up to 3) bits.

    A pair comes once for each index entry that both are in.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the index finds pairs of up to 3 differing bits")
    masks = [sum(255 << 8 * (7 - i) for i in t) for t in TRIPLES]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]  # as signed longs
    entries = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("triple", "bytes"))
    a, b = entries.alias("a"), entries.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    met = (F.expr("a.triple = b.triple AND a.bytes = b.bytes AND a.fingerprint < b.fingerprint")
           & (_shared_bytes(differing) >= 8 - bits) & (F.bit_count(differing) <= bits))
    return a.join(b, met).select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits`` bits,
    and component_id is the smallest key that links lead to, the row's own
    included. Texts without words are linked with each other. Null keys are
    never a component_id unless a component has no other; repeated rows get
    the same values; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    edges = materialize(links(prints, bits), "fingerprint-links")
    linked = edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()
    component = connected_components(linked, edges).withColumnRenamed("vertex", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).join(component, "fingerprint", "left")
    firsts = materialize(firsts.withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = firsts.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest key, null last.

    Rows are told apart by themselves: equal or missing keys neither join nor part them.
    """
    rows = numbered(docs, "_row")
    found = near_duplicates(rows, "_row", text, shingle, bits).select("_row", "component_id")
    order = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.col("_row").alias("row"))
    kept = found.join(rows.select("_row", key), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select(F.col("first.row").alias("_row")), "_row", "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
