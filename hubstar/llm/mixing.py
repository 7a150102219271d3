"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
number of times. A document's virtual finish time is the number of words that
its source has sent by its end, divided by the source's weight. Sending the
documents of all sources in the order of their finish times serves each source
by its weight at any moment; a source that runs out leaves its share to the
others. The mix is the beginning of that order, up to the total budget.

The words before a document are counted in two steps, within buckets of the
shuffled order and across them, so that no source has to pass through one task.
The virtual time at which the budget is spent follows from the sources' sizes
alone, so the cut needs no running total over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import SPACE, WORD, text_column
from hubstar.session import materialize

#: Buckets of the shuffled order within a source; a task handles whole buckets.
BUCKETS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, repeats: int) -> DataFrame:
    """(source, source_size, weight, target) from (source, source_size).

    Sources in the order of code points, null last, take ``weights`` in turn
    and share ``budget`` times all words. No target exceeds ``repeats`` times
    its source's size; what that leaves is shared among the others by weight.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (position % len(weights) + 1).cast("int"))
    # If growing virtual time has exhausted the first sources, the rest of the budget over the rest of
    # the weights is the time at which the budget ends. It is largest for the true number of exhausted
    # sources: leaving out one that is exhausted, or counting one that is not, lowers it.
    order = Window.orderBy("lasts", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    timed = (sizes.withColumn("weight", weight)
             .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
             .withColumn("lasts", F.col("most") / F.col("weight"))
             .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
             .withColumn("time", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                         / F.sum("weight").over(after)))
    ends = F.max("time").over(everything)
    return timed.withColumn("ends", ends).select(
        "source", "source_size", "weight", F.least("most", F.col("ends") * F.col("weight")).alias("target"))


def _sized(docs: DataFrame, key: str, source: str, text: str, seed: int, *more: Column) -> DataFrame:
    """Rows with their number of words and their place in the shuffled order of their source."""
    place = F.xxhash64(F.lit(seed), "key", "source", "size")
    return docs.select(docs[key].alias("key"), docs[source].cast("string").alias("source"),
                       F.regexp_count(text_column(docs, text), F.lit(WORD)).cast("long").alias("size"),
                       F.xxhash64(docs[text].cast("string")).alias("tie"), *more).withColumns(
        {"place": place, "bucket": F.pmod(place, F.lit(BUCKETS)), "line": _line()})


def _line() -> Column:
    """The source as a value that is never null, so that joins and windows can share one partitioning."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _queued(sized: DataFrame, weights: tuple[float, ...], budget: float, repeats: int) -> DataFrame:
    """``sized`` with source_size, target, taken and virtual_finish. Its rows are shuffled once."""
    parts = materialize(sized.groupBy("line", "source", "bucket").agg(F.sum("size").alias("words")), "queue-parts")
    before = Window.partitionBy("line").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("line", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, repeats)
    facts = offsets.join(targets.withColumn("line", _line()).drop("source"), "line")
    within = Window.partitionBy("line", "bucket").orderBy("place", "key", "size", "tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("base") + F.col("sent")
    cut = F.floor("target")

    def taken(turn: int) -> Column:
        """Words of the row before the cut, in this repeat of the source."""
        return F.least(F.greatest(cut - F.lit(turn) * F.col("source_size") - (end - F.col("size")), F.lit(0)), "size")

    return sized.withColumn("sent", F.sum("size").over(within)).join(facts, ["line", "bucket"]).withColumns({
        "taken": sum((taken(t) for t in range(1, repeats)), taken(0)).cast("long"),
        "virtual_finish": end / F.col("weight")})


def fair_queue(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, repeats: int = 2,
               key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """For every row of ``docs``: key, source, size (words), source_size, target, taken and virtual_finish.

    taken counts the words that the mix takes of the row over all its repeats.
    The document at a source's cut gives only its first words, so each source
    meets its target to the word. virtual_finish is the row's time in the first
    repeat. The shuffle depends on ``seed``, keys, sources and sizes alone, so
    reruns agree; rows equal in all of these follow each other by a hash of
    their texts. A null text or one without words has size 0 and is never
    taken; null keys and sources are values like any other. An empty table
    gives no rows.
    """
    sized = materialize(_sized(docs, key, source, text, seed), "document-sizes")
    return _queued(sized, weights, budget, repeats).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "taken", "virtual_finish")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, repeats: int = 2,
        key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the queue sends them, sorted by virtual finish time.

    A row that the cut leaves a part of appears with its text up to the end of
    the last word taken. Keys may repeat or be null: rows move with their place
    in the queue, and are never looked up by key.
    """
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    queue = _queued(_sized(docs, key, source, text, seed, whole), weights, budget, repeats).where("taken > 0")
    turns = F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))
    sent = queue.select("row", "size", "taken", "virtual_finish", F.explode(turns).alias("turn"))
    left = F.col("taken") - F.col("turn") * F.col("size")
    words = F.regexp_extract_all(F.col("row")[text], F.lit(f"[{SPACE}]*{WORD}"), F.lit(0))  # each with the space before it
    first = F.array_join(F.slice(words, 1, F.col("left").cast("int")), "")
    ordered = sent.withColumn("left", left).orderBy("turn", "virtual_finish")
    return ordered.select(*(F.when(F.col("left") < F.col("size"), first).otherwise(F.col("row")[c]).alias(c) if c == text
                            else F.col("row")[c].alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of one and a half times the corpus takes, sources weighing 3, 1, 2 in turn."""
    return fair_queue(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "virtual_finish")
