"""Prepare a training corpus: from raw documents to packed token sequences.

    quality rules      documents that fail go
    near duplicates    one document of each group stays
    personal data      is masked in the texts
    source mixing      documents repeat or go until sources meet their weights
    packing            documents become sequences of token ids

``run`` writes each stage's result as Parquet to a fresh folder under
spark.checkpoint.dir and reads it back for the next, so a stage is computed
once and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubstar.llm import mixing, packing, pii, quality, simhash
from hubstar.llm.tokens import tokenizer_path
from hubstar.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and a perplexity usual for their language."""
    return quality.drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, bits=3)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with addresses, card and phone numbers masked."""
    return pii.mask_personal_data(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times the corpus, with sources weighing 3, 1, 2 in turn and no document more than twice."""
    return mixing.mix(docs, weights=(3, 1, 2), budget=1.5, repeats=2)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 256 to 2,048, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mixing", source_mixing),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
