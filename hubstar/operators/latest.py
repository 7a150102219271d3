"""Choosing one row per key by a total order, without sorting whole groups.

``latest_per_key`` keeps, per key, the row that is greatest under an ordering
(for example a parsed timestamp, then every column as tie-breaker). It is a
``max`` over a struct, which Spark evaluates as a partial aggregate on each
map task and a final aggregate after the shuffle: a key holding a third of all
rows is reduced to one row per task before anything moves, unlike a
``row_number()`` window that would sort the whole group in one task.

``latest_rows`` chooses the same rows but compares whole ones only where copies
tie, so it suits wide tables: a ``max`` over wide structs sorts all its input.

``latest_values`` gives single values of those rows and reads only the columns
that these need, although ties are broken by whole rows.

Struct comparison is field by field with nulls lowest, strings by code point
(UTF-8 byte order), arrays element by element -- the tie-break rules the
warehouse documents for "latest copy".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar.session import materialize


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                   tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The greatest row per ``key`` under (``order``..., ``tie_columns``...).

    ``order`` are leading sort expressions (greatest wins, nulls lowest).
    ``tie_columns`` default to all columns in table order. Output has the
    columns of ``df`` in their original order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    ties = list(tie_columns) if tie_columns is not None else cols
    carried = [c for c in cols if c not in ties]
    winner = F.struct(
        *[o.alias(f"__order{i}") for i, o in enumerate(order)],
        *[F.col(f"`{c}`") for c in ties],
        *[F.col(f"`{c}`") for c in carried],
    )
    agg = df.groupBy(*keys).agg(F.max(winner).alias("__winner"))
    return agg.select(*[F.col(f"__winner.`{c}`").alias(c) for c in cols])


#: Up to so many keys with several rows go to every task; more are joined by hash in partitions.
BROADCAST_KEYS = 2_000_000


def latest_rows(df: DataFrame, key: str, order: Sequence[Column],
                tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``latest_per_key``, for wide tables that are cheap to read again, such as Parquet.

    Key and order alone tell which keys have several rows, and whether one of
    these is ahead. Only rows that tie for the first place are sorted whole.
    """
    place = F.struct(*(o.alias(f"o{i}") for i, o in enumerate(order)))
    places = df.select(F.col(key).alias("__key"), place.alias("__first")).groupBy("__key", "__first").agg(
        F.count(F.lit(1)).alias("n"))
    several = places.groupBy("__key").agg(F.max(F.struct("__first", "n")).alias("most"), F.sum("n").alias("n")).where("n > 1")
    several = materialize(several.select("__key", "most.__first", (F.col("most.n") > 1).alias("__tied")), "keys-with-several-rows")
    keys, ties = several.agg(F.count(F.lit(1)), F.count_if("__tied")).first()
    how = lambda n: "broadcast" if n <= BROADCAST_KEYS else "shuffle_hash"
    same, first = F.col(key).eqNullSafe(F.col("__key")), place.eqNullSafe(F.col("__first"))
    alone = F.col("__tied").isNull() | (~F.col("__tied") & first)
    sure = df.join(several.hint(how(keys)), same, "left").where(alone).select(*(F.col(f"`{c}`") for c in df.columns))
    if not ties:
        return sure
    tied = df.join(several.where("__tied").hint(how(ties)), same & first, "left_semi")
    return sure.unionByName(latest_per_key(tied, key, order, tie_columns))


def latest_values(df: DataFrame, key: str, time: Column, values: dict[str, Column]) -> DataFrame:
    """(key, *values): expressions over the row that ``latest_per_key(df, key, [time])`` chooses.

    Per key, the greatest and the least ``values`` among the rows with the
    greatest ``time`` are compared. Mostly they are equal, since copies that tie
    are repeats, and then it does not matter which row wins. Only the keys
    where they differ are decided by whole rows, and only if there are any are
    the other columns read at all.
    """
    rows = df.select(F.col(key).alias("key"), time.alias("time"), F.struct(*(v.alias(n) for n, v in values.items())).alias("v"))
    newest_first = F.struct(F.isnull("time").alias("none"), (-F.unix_micros("time")).alias("age"), "v")
    ends = rows.groupBy("key").agg(F.max(F.struct("time", "v")).alias("most"), F.min(newest_first).alias("least"))
    found = materialize(ends.select("key", F.col("most.v").alias("v"), (
        ~F.col("most.v").eqNullSafe(F.col("least.v"))).alias("tied")), "latest-values")
    sure = found.where(~F.col("tied")).select(F.col("key").alias(key), *(F.col(f"v.`{n}`").alias(n) for n in values))
    tied = found.where("tied").select(F.col("key").alias("__tied"))
    if tied.isEmpty():
        return sure
    whole = latest_per_key(df.join(tied, F.col(key).eqNullSafe(F.col("__tied")), "left_semi"), key, [time])
    return sure.unionByName(whole.select(key, *(v.alias(n) for n, v in values.items())))
