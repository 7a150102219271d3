"""Reshaping nested records into flat star-schema rows.

Each operator is a pure ``DataFrame -> DataFrame`` function over built-in
expressions, so it stays inside whole-stage code generation and nested column
pruning reaches the Parquet scan (only the struct fields used are read).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefixed(names: Iterable[str], prefix: str, source: str | None = None) -> list[Column]:
    """Columns ``names`` (optionally inside struct ``source``) renamed ``prefix + name``."""
    return [F.col(f"{source}.{n}" if source else n).alias(prefix + n) for n in names]


def lift(path: str, alias: str) -> Column:
    """A nested field lifted to a top-level column; null when any parent is null."""
    return F.col(path).alias(alias)


def flatten(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    """One struct expanded into its ``fields`` (in that order); a null struct gives nulls."""
    return df.select(*[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def unnest(df: DataFrame, array_col: str, alias: str, keep: Sequence[str] = (),
           keep_empty: bool = False) -> DataFrame:
    """One row per array element next to the ``keep`` columns.

    Null or empty arrays give no row unless ``keep_empty``, which emits one
    row with a null element instead.
    """
    gen = F.explode_outer if keep_empty else F.explode
    return df.select(*keep, gen(F.col(array_col)).alias(alias))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not null (pushed into the scan as IsNotNull)."""
    return df.where(F.col(key).isNotNull())


def dimension(df: DataFrame, key: str) -> DataFrame:
    """A dimension as published: null keys removed, distinct over all columns.

    Distinct runs as a partial (map-side) then final hash aggregate, so a
    popular member collapses before the shuffle.
    """
    return drop_null_keys(df, key).distinct()
