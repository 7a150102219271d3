"""Column profiles: completeness, exact distinct counts and value ranges of whole tables.

Every row is turned into (column, value) pairs, and equal pairs are counted,
first within each task and then in one shuffle for all columns together. All
figures of a column follow from its counted values, so a table is computed and
read once, however many columns it has. Long texts are counted by their
SHA-256, which keeps the shuffle narrow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts up to this length are counted as they are.
SHORT = 40


def _pair(place: int, name: str, kind: str) -> Column:
    """A column's place, its value as a key, and the value's size: the number itself or the text's length."""
    value = F.col(f"`{name}`")
    text = value.cast("string")
    key = F.when(F.length(text) <= SHORT, F.concat(F.lit("="), text)).otherwise(F.concat(F.lit("#"), F.sha2(text, 256)))
    size = {"bigint": value, "string": F.length(value)}.get(kind, F.lit(None))
    return F.struct(F.lit(place).alias("place"), key.alias("key"), size.cast("bigint").alias("size"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, also for empty tables.

    rows, nulls, distinct_values (not null, text compared exactly), min_value
    and max_value of bigint columns, min_length and max_length of text in code
    points, and true_values of boolean columns. What does not apply is null.
    """
    columns = [(table, place, name, kind) for table, df in tables.items() for place, (name, kind) in enumerate(df.dtypes)]
    pairs = reduce(DataFrame.union, (
        df.select(F.lit(table).alias("table_name"), F.explode(F.array(*(
            _pair(place, name, kind) for place, (name, kind) in enumerate(df.dtypes)))).alias("pair"))
        for table, df in tables.items()))
    values = pairs.groupBy("table_name", "pair.place", "pair.key").agg(
        F.count(F.lit(1)).alias("n"), F.min("pair.size").alias("size"))
    counted = values.groupBy("table_name", "place").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("nulls"),
        F.count("key").alias("distinct_values"), F.min("size").alias("least"), F.max("size").alias("most"),
        F.sum(F.when(F.col("key") == "=true", F.col("n"))).alias("yes"))
    known = pairs.sparkSession.createDataFrame(columns, "table_name string, place int, column_name string, kind string")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    only = lambda kind, value, name: F.when(F.col("kind") == kind, value).cast("bigint").alias(name)
    return known.join(counted, ["table_name", "place"], "left").select(
        "table_name", "column_name", number("rows"), number("nulls"), number("distinct_values"),
        only("bigint", F.col("least"), "min_value"), only("bigint", F.col("most"), "max_value"),
        only("string", F.col("least"), "min_length"), only("string", F.col("most"), "max_length"),
        only("boolean", F.coalesce("yes", F.lit(0)), "true_values"))
