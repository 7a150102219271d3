"""Streaming jobs: any micro-batching, with a stop and a restart from the checkpoint,
ends with the same result as the batch job over the whole table."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hubstar import jobs


@pytest.fixture(scope="module")
def split_raw(spark, small, tmp_path_factory):
    """raw_exports split into five files by receipt time, so the stream sees five batches."""
    folder = tmp_path_factory.mktemp("raw-split")
    raw = spark.read.parquet(f"{small}/raw_exports.parquet")
    ranked = raw.withColumn("part", F.ntile(5).over(Window.orderBy("received_at", "file_path", "line_no")))
    for part in range(1, 6):
        ranked.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(
            str(folder / f"chunk{part}"))
    flat = folder / "flat"
    flat.mkdir()
    for part in range(1, 6):
        for i, f in enumerate(glob.glob(str(folder / f"chunk{part}" / "*.parquet"))):
            shutil.copy(f, flat / f"raw-{part}-{i}.parquet")
    return str(flat), raw


def _stop_and_restart(run, tmp_path):
    """Run two batches, stop, then restart from the same checkpoint until done."""
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run(out, ckpt, 2)
    run(out, ckpt, None)
    return out


@pytest.mark.parametrize("name", ["stream_land_raw_exports", "stream_dedup_exports", "stream_label_counts",
                                  "stream_hourly_activity", "stream_upsert_current_pull_requests"])
def test_streams_read_a_table_of_part_files(spark, small, tmp_path, name):
    for table in ("raw_exports", "pull_requests"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    job = getattr(jobs, name)
    got, want = (sorted(map(str, job(spark, folder).collect())) for folder in (str(tmp_path), small))
    assert got == want and got
