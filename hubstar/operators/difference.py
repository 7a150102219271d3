"""What changed between two tables, by whole rows and with respect to repeats.

Rows are compared by a SHA-256 fingerprint of all their values, so wide rows
never move: each side sends one short key per distinct row and task, with the
number of times it stands there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(columns: list[str]) -> Column:
    """A fingerprint of a row's values: null equals null, and text counts exactly."""
    return F.unhex(F.sha2(F.to_json(F.struct(*(F.col(f"`{c}`") for c in columns)), {"ignoreNullFields": "false"}), 256))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row (rows, added, removed): the rows of ``after``, and how it differs from ``before``.

    A row that stands m times before and n times after adds max(n - m, 0) to
    added and max(m - n, 0) to removed, so a changed row counts in both.
    Both tables need the same columns, in any order.
    """
    columns = after.columns
    if sorted(columns) != sorted(before.columns):
        raise ValueError("the tables have different columns")
    side = lambda df, new: df.select(row_fingerprint(columns).alias("row"), F.lit(new).alias("new"))
    count = lambda new: F.count(F.when(F.col("new") == F.lit(new), 1))
    rows = side(before, False).union(side(after, True)).groupBy("row").agg(count(False).alias("m"), count(True).alias("n"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
    return rows.agg(total(F.col("n")).alias("rows"), total(F.greatest(F.col("n") - F.col("m"), F.lit(0))).alias("added"),
                    total(F.greatest(F.col("m") - F.col("n"), F.lit(0))).alias("removed"))
