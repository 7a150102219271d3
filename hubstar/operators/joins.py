"""A left outer equi-join that stays balanced when one right-side key is huge.

Adaptive execution splits skewed partitions of both sides of an inner join, but
of a left outer join only the preserved side. So matches come from an inner
join, and left rows without a match from an anti-join against the right side's
distinct keys. An inner join drops null keys before it shuffles; the anti-join
does the same, so both use one shuffle of the left side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``left_key == right_key``; columns of both, left first.

    Null keys match nothing. ``left`` may be read several times, so it must give the same rows each time.
    """
    keyed, keyless = left.where(left[left_key].isNotNull()), left.where(left[left_key].isNull())
    matched = keyed.join(right, keyed[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("__key")).distinct()
    unmatched = keyed.join(keys, keyed[left_key] == keys["__key"], "left_anti").unionByName(keyless)
    return matched.unionByName(unmatched, allowMissingColumns=True)
