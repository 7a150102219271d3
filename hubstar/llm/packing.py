"""Hierarchical packing of documents into training sequences of several lengths.

Each document goes to a tier by its length: the shortest context that holds it
whole. Documents longer than the longest context give full sequences first and
are routed by what is left. The tiers are then packed from the longest to the
shortest: a sequence opens with a document of its own tier, and its gap is
filled with the largest documents of the shorter tiers that fit, then with the
beginning of one that does not. So a sequence is full, and few documents are
cut. Last, the sequences are dealt to step groups so that groups hold the same
number of tokens and the same mix of lengths.

Packing happens where the documents are read: a task packs what passes through
it, in blocks of bounded size, and nothing is shuffled. Only the last sequence
of a block can need padding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubstar.llm.batches import slices, text_column
from hubstar.llm.tokens import encoder, share_tokenizer, tokenizer_path

#: Context lengths in tokens, each a power of two.
TIERS = (256, 512, 1024, 2048)

#: Tokens that are packed together, and tokens of one step group.
BLOCK_TOKENS, STEP_TOKENS = 4 << 20, 1 << 16

Piece = tuple[int, int, int]  # document's place in the block, first token, length
PIECE_SCHEMA = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
                "sequence_length long, padded_length long, step_group long, ids binary")


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Sequences for documents of the given lengths; every token is in exactly one piece.

    All sequences but the last are exactly as long as one of ``tiers``.
    """
    longest = tiers[-1]
    sequences: list[list[Piece]] = []
    shelves: list[list[tuple[int, int, int]]] = [[] for _ in tiers]  # by tier: (length, document, start), ascending
    for doc, n in enumerate(lengths):
        full = n // longest
        sequences += [[(doc, k * longest, longest)] for k in range(full)]
        if left := n - full * longest:
            shelves[next(i for i, t in enumerate(tiers) if left <= t)].append((left, doc, full * longest))
    for shelf in shelves:
        shelf.sort()
    for tier in range(len(tiers) - 1, -1, -1):
        while shelves[tier]:
            n, doc, start = shelves[tier].pop()
            pieces, gap = [(doc, start, n)], tiers[tier] - n
            for shelf in shelves[tier::-1]:
                while gap and (at := bisect_right(shelf, (gap, len(lengths), 0))):
                    n, doc, start = shelf.pop(at - 1)
                    pieces.append((doc, start, n))
                    gap -= n
            if gap and (at := next((i for i in range(tier + 1) if shelves[i]), None)) is not None:
                n, doc, start = shelves[at].pop()  # longer than the gap: its beginning fills it
                pieces.append((doc, start, gap))
                n, start, gap = n - gap, start + gap, 0
                to = next(i for i, t in enumerate(tiers) if n <= t)
                shelves[to].insert(bisect_right(shelves[to], (n, doc, start)), (n, doc, start))
            sequences.append(pieces)
    return sequences


def step_groups(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence: groups get the same tokens and the same share of each length.

    Sequences are dealt in turn, the longest first, back and forth over the groups.
    """
    groups = max(1, round(sum(lengths) / step_tokens))
    dealt = [0] * len(lengths)
    for turn, at in enumerate(sorted(range(len(lengths)), key=lambda i: -lengths[i])):
        row, k = divmod(turn, groups)
        dealt[at] = k if row % 2 == 0 else groups - 1 - k
    return dealt


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id",
                   text: str = "text", tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: ``key`` and the columns of ``PIECE_SCHEMA``.

    ``tokenizer`` is the path of a file of the tokenizers library; ``end_id``
    closes each document. start counts the document's tokens before the piece,
    offset the sequence's. ids holds the piece's token ids as little-endian
    unsigned 32-bit integers. A sequence that is not full is padded to the
    longest tier unless its length is a power of two; padding is not stored.
    A null or empty text gives the end id alone. Keys may repeat or be null:
    each row is a document of its own. Other columns are left out. An empty
    table gives no rows.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        keys, ids, size = [], [], 0
        for batch in slices(batches):
            for k, tokens in zip(batch.column("key").to_pylist(), encoder(definition).encode(
                    batch.column("text").to_pylist()), strict=True):
                keys.append(k)
                ids.append(np.append(tokens, tokens.dtype.type(end_id)))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield keys, ids
                    keys, ids, size = [], [], 0
        if keys:
            yield keys, ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 33
        group_id = sequence_id
        for keys, ids in blocks(batches):
            sequences = pack([len(x) for x in ids], tiers)
            sizes = [sum(n for _, _, n in s) for s in sequences]
            groups = step_groups(sizes)
            rows = []
            for pieces, size, group in zip(sequences, sizes, groups, strict=True):
                padded = size if size & (size - 1) == 0 else tiers[-1]
                offset = 0
                for doc, start, n in pieces:
                    rows.append((keys[doc], start, n, len(ids[doc]), sequence_id, offset, size, padded,
                                 group_id + group, ids[doc][start:start + n].astype("<u4").tobytes()))
                    offset += n
                sequence_id += 1
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
            group_id += max(groups) + 1

    kind = docs.schema[key].dataType
    names = [key, *(c.split()[0] for c in PIECE_SCHEMA.split(", "))]
    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(kind), *[pa.int64()] * 8, pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(docs[key].alias("key"), text_column(docs, text).alias("text")).mapInArrow(
        run, f"`{key}` {kind.simpleString()}, {PIECE_SCHEMA}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens; the checksum of each piece stands for its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "padded_length", "step_group")
