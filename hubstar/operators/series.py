"""Ordered operations per key (previous value, next time, row number) without one task per key.

A window partitioned by key alone sends every row of a key to one task, so a
key holding a third of all rows means a third of the data in one sort. These
helpers order rows per key by a timestamp (then tie-break columns) in two
levels: windows run within (key, UTC day), and the links between days go
through a per-(key, day) summary -- at most one row per key and calendar
day -- ordered with a window whose size is bounded by the calendar, not by
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubstar.functions.timestamps import utc_date_of_timestamp

_DAY = "__day"


def _order(ts: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(ts).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in ties]]


def _with_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(_DAY, utc_date_of_timestamp(ts))


def previous_value(df: DataFrame, key: str, ts: str, ties: Sequence[str], value: Column,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in (ts, ties) order."""
    d = _with_day(df.withColumn("__v", value), ts)
    in_day = Window.partitionBy(key, _DAY).orderBy(*_order(ts, ties))
    d = d.withColumn("__prev_in_day", F.lag("__v").over(in_day))
    d = d.withColumn("__first_in_day", F.row_number().over(in_day) == 1)
    last = d.groupBy(key, _DAY).agg(
        F.max(F.struct(F.col(ts), *[F.col(c) for c in ties], F.col("__v").alias("v"))).alias("__last"))
    by_day = Window.partitionBy(key).orderBy(_DAY)
    last = last.select(key, _DAY, F.lag("__last.v").over(by_day).alias("__prev_day_last"))
    d = d.join(last, [key, _DAY], "left")
    prev = F.when(F.col("__first_in_day"), F.col("__prev_day_last")).otherwise(F.col("__prev_in_day"))
    return d.withColumn(out, prev).drop("__v", "__prev_in_day", "__first_in_day", "__prev_day_last", _DAY)


def next_time(df: DataFrame, key: str, ts: str, ties: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: ``ts`` of the next row of the same key in (ts, ties) order."""
    d = _with_day(df, ts)
    in_day = Window.partitionBy(key, _DAY).orderBy(*_order(ts, ties))
    d = d.withColumn("__next_in_day", F.lead(ts).over(in_day))
    first = d.groupBy(key, _DAY).agg(F.min(ts).alias("__first"))
    by_day = Window.partitionBy(key).orderBy(_DAY)
    first = first.select(key, _DAY, F.lead("__first").over(by_day).alias("__next_day_first"))
    d = d.join(first, [key, _DAY], "left")
    return d.withColumn(out, F.coalesce("__next_in_day", "__next_day_first")).drop(
        "__next_in_day", "__next_day_first", _DAY)


def row_number(df: DataFrame, key: str, ts: str, ties: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 1-based position of the row within its key in (ts, ties) order."""
    d = _with_day(df, ts)
    in_day = Window.partitionBy(key, _DAY).orderBy(*_order(ts, ties))
    d = d.withColumn("__rn_in_day", F.row_number().over(in_day))
    counts = d.groupBy(key, _DAY).agg(F.count(F.lit(1)).alias("__n"))
    by_day = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(key, _DAY, F.coalesce(F.sum("__n").over(by_day), F.lit(0)).alias("__before"))
    d = d.join(counts, [key, _DAY], "left")
    return d.withColumn(out, (F.col("__before") + F.col("__rn_in_day")).cast("int")).drop(
        "__rn_in_day", "__before", _DAY)
