"""Exact order statistics per group, by selection over counted values.

Spark's exact percentile aggregates keep every distinct value of a group in one
buffer, which a group with a third of all rows cannot afford. Here no step
holds a group:

1. equal values of a group are counted, first within each task, so a value that
   fills a third of a group is one row;
2. the counted values are sorted by ranges over all groups together, and each
   range knows how many values of a group it has;
3. running sums over these totals tell which range holds a requested rank, and
   only that range is read in order.

Small and large groups take the same way. Nearest-rank percentiles and medians
are built on top.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubstar.session import materialize


def counted_values(values: DataFrame, group: str, value: str) -> DataFrame:
    """(g, v, n, part): each group's distinct non-null values with their counts, and the sorted range they are in.

    The group is wrapped in a struct, in which a null group equals itself.
    """
    pairs = values.select(F.struct(F.col(group).alias("key")).alias("g"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    counted = pairs.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counted.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()), "counted-values")


def _values_at(counted: DataFrame, ranks: dict[str, Column]) -> DataFrame:
    """(g, name, v): for each group the value at each of ``ranks``, 1-based expressions over ``size``, the group's count."""
    before = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("g", "part").agg(F.sum("n").alias("own"))
    parts = parts.withColumn("before", F.coalesce(F.sum("own").over(before), F.lit(0))).withColumn(
        "size", F.sum("own").over(Window.partitionBy("g")))
    wanted = parts.select("g", "part", "own", "before", F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), (rank.cast("long") - F.col("before")).alias("offset"))
        for name, rank in ranks.items()))).alias("at")).where("at.offset > 0 AND at.offset <= own")
    wanted = wanted.groupBy("g", "part").agg(F.collect_list("at").alias("wanted"))  # one entry a rank at most
    through = F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
    inside = counted.join(wanted, ["g", "part"]).withColumn("through", through)
    here = F.filter("wanted", lambda w: (w["offset"] <= F.col("through")) & (w["offset"] > F.col("through") - F.col("n")))
    return inside.select("g", "v", F.explode(here).alias("at")).select("g", "at.name", "v")


def values_at_ranks(values: DataFrame, group: str, value: str, ranks: dict[str, Column]) -> DataFrame:
    """(group, name, value): the value at each of ``ranks`` of each group in ascending order, nulls left out.

    A rank is a 1-based expression over ``size``, the number of the group's
    values; one beyond it gives no row.
    """
    found = _values_at(counted_values(values, group, value), ranks)
    return found.select(F.col("g.key").alias(group), "name", F.col("v").alias(value))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """One row per group: ``p<X>`` columns, the smallest value with at least X% of values at or below it."""
    size = F.col("size")
    ranks = {f"p{p}": F.greatest(F.floor((size * p + 99) / 100), F.lit(1)) for p in percents}
    found = values_at_ranks(values, group, value, ranks)
    return found.groupBy(group).agg(*(F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in ranks))


def medians(values: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """One row per group with at least one value: the middle value, or the mean of the two middle ones."""
    size = F.col("size")
    found = values_at_ranks(values, group, value, {"lower": F.floor((size + 1) / 2), "upper": F.floor(size / 2) + 1})
    return found.groupBy(group).agg(F.avg(value).alias(out))
