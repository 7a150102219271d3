"""Files for bulk loading into a column-store warehouse.

Such warehouses refuse a text beyond a fixed number of bytes, and load the
files that a manifest names. Each run writes every table into a folder of its
own, ``<root>/<run_date>/<table>/load-<run>/``, cuts the texts that are too
long, and then points ``<root>/<run_date>/<table>.manifest`` to the new files.
Loading by manifest therefore takes each row once, however often a date is
exported, and a run that stops half-way leaves the manifest before it valid.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubstar.plans.publish import warehouse_tables
from hubstar.sinks.snapshot import check_run_date
from hubstar.sources.locations import check_location

MAX_BYTES = 65535

RESULT = "table_name string, column_name string, cut_values bigint, widest_bytes bigint"


def cut_text(text: str | Column, max_bytes: int) -> Column:
    """The longest beginning of whole code points of ``text`` that takes at most ``max_bytes`` (4 or more) in UTF-8."""
    text = F.col(text) if isinstance(text, str) else text
    data = text.cast("binary")

    def continues(at: int) -> Column:
        return F.substring(data, at, 1).between(F.unhex(F.lit("80")), F.unhex(F.lit("BF")))

    # A code point has at most three continuation bytes; the cut goes before a byte that is none.
    length = F.when(~continues(max_bytes + 1), max_bytes)
    for back in (1, 2):
        length = length.when(~continues(max_bytes + 1 - back), max_bytes - back)
    length = length.otherwise(max_bytes - 3)
    return F.when(F.octet_length(text) > max_bytes, data.substr(F.lit(1), length).cast("string")).otherwise(text)


def manifest_path(root: str, run_date: str, table: str) -> str:
    return f"{root.rstrip('/')}/{run_date}/{table}.manifest"


def _write_manifest(spark: SparkSession, folder: str, path: str) -> None:
    """Name the data files of ``folder``, with their sizes, in the manifest at ``path``."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop(path)
    fs = target.getFileSystem(conf)
    files = sorted((f.getPath().toString(), f.getLen()) for f in fs.listStatus(hadoop(folder))
                   if not f.getPath().getName().startswith(("_", ".")))
    entries = [{"url": url, "mandatory": True, "meta": {"content_length": size}} for url, size in files]
    out = fs.create(target, True)
    try:
        out.write(bytearray(json.dumps({"entries": entries}, indent=1).encode()))
    finally:
        out.close()


def write_load_files(df: DataFrame, folder: str, max_bytes: int) -> list[tuple[str, int, int | None]]:
    """Write ``df`` with its texts cut; (column, texts cut, bytes of the longest text written) per string column.

    The figures are gathered while the rows are written, so they take no second pass.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    seen = Observation()
    measures = []
    for i, name in enumerate(texts):
        size = F.octet_length(F.col(f"`{name}`"))
        measures.append(F.count(F.when(size > max_bytes, 1)).alias(f"cut{i}"))
        measures.append(F.max(F.octet_length(cut_text(f"`{name}`", max_bytes))).alias(f"widest{i}"))
    rows = df.observe(seen, F.count(F.lit(1)).alias("rows"), *measures)
    rows.withColumns({name: cut_text(f"`{name}`", max_bytes) for name in texts}).write.parquet(folder)
    found = seen.get
    return [(name, found.get(f"cut{i}") or 0, found.get(f"widest{i}")) for i, name in enumerate(texts)]


def bulk_load_export(prs: DataFrame, issues: DataFrame, root: str, run_date: str | dt.date,
                     max_bytes: int = MAX_BYTES) -> DataFrame:
    """Write pr_issues, labels and milestones for bulk loading, with a manifest each.

    Every row is written, also where cutting makes rows equal. Returns one row
    per table and string column: the texts cut, and the bytes of the longest
    one written, null if there is none.
    """
    if max_bytes < 4:
        raise ValueError("max_bytes must hold any character, so 4 at least")
    check_location(root)
    run_date, run = check_run_date(run_date), uuid.uuid4().hex[:12]
    spark, found = prs.sparkSession, []
    for table, df in warehouse_tables(prs, issues).items():
        folder = f"{root.rstrip('/')}/{run_date}/{table}/load-{run}"
        found += [(table, *row) for row in write_load_files(df, folder, max_bytes)]
        _write_manifest(spark, folder, manifest_path(root, run_date, table))
    return spark.createDataFrame(found, RESULT)
