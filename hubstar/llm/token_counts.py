"""Count tokens per document without shuffling or materialising them.

Two tiers of lookup, both on the map side: a small table of the corpus's most
frequent pre-tokens and their lengths in tokens, broadcast to all workers, and
behind it each worker's own cache, which the tokenizer fills on a miss. The
frequent pre-tokens come from a frequent-items sketch over all texts; tasks
exchange only their sketches. The sketch decides how fast a lookup is, never
what it returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hubstar.llm.batches import slices, text_column
from hubstar.llm.tokens import PIECE, PieceEncoder, encoder, share_tokenizer, tokenizer_path

#: Entries of the broadcast table, and items that each sketch tracks to find them.
FREQUENT, TRACKED = 10_000, 100_000


def frequent_pieces(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of all texts, each with the space before it, from a sketch of bounded size.

    Tasks' sketches are merged in two levels, so that of n sketches no task reads more than about the root of n.
    """
    groups = isqrt(docs.rdd.getNumPartitions()) + 1
    words = docs.select(F.explode(F.split(text_column(docs, text), " ")).alias("word"),
                        (F.spark_partition_id() % groups).alias("part"))
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")).alias("top")).select("top.item")
    return [" " + x["item"] for x in top.collect() if x["item"]]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``) in place of its text.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library. A null text counts as an empty one: no bytes, no tokens. Columns
    of ``docs`` that have the names of the new ones are replaced. Repeated
    rows are counted each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    pieces = frequent_pieces(docs, text)
    frequent = PieceEncoder(definition.value)
    table = spark.sparkContext.broadcast(
        {p: len(ids) for p, ids in zip(pieces, frequent.encode(pieces), strict=True) if PIECE.fullmatch(p)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = table.value, encoder(definition)
        for batch in slices(batches, "_text"):
            cut = [[t] if "<|" in t else PIECE.findall(t) for t in batch.column("_text").to_pylist()]
            own.forget()
            width = own.kind.itemsize
            tokens = [sum([known[p] if p in known else len(own[p]) // width for p in ps]) for ps in cut]
            kept = [batch.column(c) for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pc.binary_length(batch.column("_text")).cast(pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                [*(c for c in batch.schema.names if c != "_text"), "n_bytes", "n_tokens", "over_limit"])

    rest = docs.drop(text, "n_bytes", "n_tokens", "over_limit")
    schema = StructType([*rest.schema, StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
                         StructField("over_limit", BooleanType())])
    return docs.select(*rest.columns, text_column(docs, text).alias("_text")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE of 50,257 ids, and whether they exceed 1,024."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
