"""Remove passages that an earlier document already has, byte by byte.

For each place of a text, the longest previous factor is the longest string
that starts there and also starts in an earlier document. Every such string of
at least ``LENGTH`` bytes is removed; its first occurrence stays. Only whether a
factor reaches ``LENGTH`` matters, so its own length is not computed: strings of
``LENGTH`` bytes are sorted, and of equal ones the smallest document's stay.

One suffix array over a corpus would need every suffix in one order. This job
needs only suffixes that can match, and only their first ``LENGTH`` bytes:

1. Equal texts become one, with the smallest key.
2. Each window of ``LENGTH`` bytes is assigned an anchor, the string of ``GRAM``
   bytes in it with the smallest hash. Equal windows have the same anchor, and
   neighbouring windows mostly share one. Anchors that occur in a single text
   cannot belong to a repeated passage.
3. For the other anchors, the stretches of text around them meet in one place,
   and a suffix array of these finds the windows with an earlier match.
4. Each text is left with the bytes that no such window covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import slices, text_column
from hubstar.session import materialize

#: Bytes of a string that counts as repeated, and of an anchor within it.
LENGTH, GRAM = 50, 16

#: Stretches whose suffixes are sorted together, in bytes; those of one anchor are never parted.
SORTED = 4 << 20


def _words(data: np.ndarray) -> np.ndarray:
    """At each place, the next eight bytes as one number in big-endian order; zeros follow the end."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x[:-step] = x[:-step] << np.uint64(8 * step) | x[step:]
    return x[:len(data)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def stretches(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(text, start, end, anchor): runs of windows with the same anchor.

    start and end count bytes in the text; the run's windows are all those of
    ``length`` bytes within. anchor is the hash of the anchor string.
    """
    if not any(len(t) >= length for t in texts):
        return (np.zeros(0, np.int64),) * 4
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    words = _words(data)
    hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for at in (*range(0, gram - 8, 8), gram - 8):
        hashes = _mixed(hashes + words[at:at + len(hashes)])
    best = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span, size = 1, length - gram + 1
    while span * 2 <= size:  # the smallest of the next 1, 2, 4, ... places
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if size > span:
        best = np.minimum(best[:span - size], best[size - span:])
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)  # of the window from each place
    text = np.repeat(np.arange(len(texts)), ends - begins)[:len(anchor)]
    whole = np.arange(len(anchor)) + length <= ends[text]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    last = np.append(first[1:], len(anchor))
    last = np.minimum(last, ends[text[first]] - length + 1)
    return text[first], first - begins[text[first]], last - 1 + length - begins[text[first]], hashes[anchor[first]].view(np.int64)


def repeated_places(pieces: list[bytes], order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The places, in the joined ``pieces``, of windows that a piece of smaller ``order`` also has.

    Suffixes are sorted by their first ``length`` bytes, eight at a time. Among
    those that agree so far, documents ascend; so the previous smaller position
    of a suffix lies in its run, unless the suffix is in the run's first
    document, and the next smaller one always lies beyond the run.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    windows = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), windows)
    places = np.arange(len(piece)) - (np.cumsum(windows) - windows)[piece] + (np.cumsum(sizes) - sizes)[piece]
    words = _words(data)
    keys = [words[places + at] for at in (*range(0, length - 8, 8), length - 8)]
    suffixes = np.lexsort((order[piece], *keys[::-1]))
    new = np.zeros(len(places), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[suffixes]) != 0
    first = order[piece[suffixes]]
    heads = np.flatnonzero(new)
    smallest = np.repeat(first[heads], np.diff(np.append(heads, len(first))))
    return np.sort(places[suffixes[first > smallest]])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that the spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


class _Sorter:
    """Takes stretches in the order of anchors and keys, and gives the spans of their texts that repeat."""

    def __init__(self) -> None:
        self.anchor, self.seen = None, {}
        self.clear()

    def clear(self) -> None:
        self.pieces, self.order, self.ids, self.starts, self.size = [], [], [], [], 0

    def add(self, anchor: int, key: int, id: int, start: int, piece: bytes) -> Iterator[tuple[int, int, int]]:
        if anchor != self.anchor:
            if self.size >= SORTED:
                yield from self.sort()
            self.anchor, self.seen = anchor, {}
        if (earlier := self.seen.setdefault(piece, key)) < key:
            yield id, start, start + len(piece)
        elif earlier == key:
            self.pieces.append(piece)
            self.order.append(key)
            self.ids.append(id)
            self.starts.append(start)
            self.size += len(piece)

    def sort(self) -> Iterator[tuple[int, int, int]]:
        if self.pieces:
            places = repeated_places(self.pieces, np.array(self.order))
            ends = np.cumsum([len(p) for p in self.pieces])
            piece = np.searchsorted(ends, places, side="right")
            at = places - ends[piece] + [len(self.pieces[p]) for p in piece] + np.array(self.starts)[piece]
            new = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(piece) != 0))[:len(places)])
            last = np.append(new[1:], len(places))[:len(new)] - 1
            yield from zip(np.array(self.ids)[piece[new]].tolist(), at[new].tolist(), (at[last] + LENGTH).tolist(), strict=True)
        self.clear()


def _distinct_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, key, sha256, text): each text once, with its smallest key; ids are the table's own."""
    rows = docs.select(F.coalesce(docs[key].cast("long"), F.lit(-1 << 63)).alias("key"), text_column(docs, text).alias("text"))
    return materialize(rows.groupBy("text").agg(F.min("key").alias("key")).select(
        F.monotonically_increasing_id().alias("id"), "key", F.sha2("text", 256).alias("sha256"), "text"), "distinct-texts")


def _shared_anchors(texts: DataFrame) -> DataFrame:
    """(id, anchors) of the texts that have anchors in common with another text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = np.asarray(batch.column("id"))
            text, _, _, anchor = stretches([t.encode() for t in batch.column("text").to_pylist()])
            order = np.lexsort((anchor, text))
            text, anchor = text[order], anchor[order]
            once = np.append(True, (np.diff(text) != 0) | (anchor[1:] != anchor[:-1]))[:len(text)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[once]), pa.array(ids[text[once]])], ["anchor", "id"])

    same = Window.partitionBy("anchor")
    found = texts.select("id", "text").mapInArrow(run, "anchor long, id long")
    shared = found.withColumn("least", F.min("id").over(same)).withColumn("most", F.max("id").over(same))
    return materialize(shared.where("least < most").groupBy("id").agg(F.collect_list("anchor").alias("anchors")), "shared-anchors")


def _repeated_spans(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """(id, start, end): parts of texts, in bytes, that repeat an earlier text; they may overlap."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = np.asarray(batch.column("id")), np.asarray(batch.column("key"))
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            text, start, end, anchor = stretches(texts)
            wanted = np.isin(anchor, np.asarray(batch.column("anchors").flatten()))
            text, start, end, anchor = text[wanted], start[wanted], end[wanted], anchor[wanted]
            pieces = [texts[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(keys[text]), pa.array(ids[text]), pa.array(start), pa.array(pieces, pa.binary())],
                ["anchor", "key", "id", "start", "piece"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter, found = _Sorter(), []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "id", "start", "piece")), strict=True):
                found += sorter.add(*row)
            if found:
                yield spans(found)
                found = []
        if found := list(sorter.sort()):
            yield spans(found)

    def spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["id", "start", "end"])

    pieces = texts.select("id", "key", "text").join(anchors, "id").mapInArrow(
        cut, "anchor long, key long, id long, start long, piece binary")
    return materialize(pieces.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(
        match, "id long, start long, end long"), "repeated-spans")


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: key, n_bytes, removed (spans of bytes), n_removed, and kept_sha256 of what is left.

    A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
    in a document with a smaller key. Matches are judged on the whole input.
    Documents with equal keys do not count as earlier than each other; a null
    key counts as the smallest. A null text is an empty one. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")  # each step's shuffle files go once its table is written
    try:
        texts = _distinct_texts(docs, key, text)
        spans = _repeated_spans(texts, _shared_anchors(texts))
        by_text = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

        def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                removed, kept = [], []
                for whole, parts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                    data, at, rest = whole.encode(), 0, sha256()
                    removed.append([{"start": a, "end": b} for a, b in merged([(p["start"], p["end"]) for p in parts])])
                    for part in removed[-1]:
                        rest.update(data[at:part["start"]])
                        at = part["end"]
                    rest.update(data[at:])
                    kept.append(rest.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(removed, SPANS), pa.array(kept)], ["id", "removed", "kept"])

        left = materialize(texts.select("id", "text").join(by_text, "id").mapInArrow(
            leave, "id long, removed array<struct<start: long, end: long>>, kept string"), "texts-left")
    finally:
        spark.conf.set(setting, before)
    facts = texts.select("id", F.col("key").alias("first"), "sha256").join(left, "id", "left").drop("id")
    rows = docs.select(docs[key], F.octet_length(text_column(docs, text)).cast("long").alias("n_bytes"),
                       F.sha2(text_column(docs, text), 256).alias("sha256")).join(facts, "sha256")
    copy = (F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)) > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<start: long, end: long>>")
    rows = rows.withColumn("removed", F.when(copy, whole).otherwise(F.coalesce("removed", none)))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select(key, "n_bytes", "removed", size.alias("n_removed"), F.when(copy, F.sha2(F.lit(""), 256)).otherwise(
        F.coalesce("kept", "sha256")).alias("kept_sha256"))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats strings of 50 bytes or more from earlier documents."""
    found = find_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
