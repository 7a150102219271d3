"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer input splits.

    Parsing JSON and scanning long texts are CPU-bound and run where the rows
    are; an export that arrives as a few large files would otherwise be
    processed by a few tasks. With many splits (the usual case at scale) the
    frame is returned unchanged, so no shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
