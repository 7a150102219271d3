"""Publishing tables into the session catalog and into JDBC databases."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def write_catalog_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                         location: str | None = None) -> DataFrame:
    """Create or append catalog tables ``database.<name>``; rows are counted back by name.

    ``location`` places a new database's files; otherwise the catalog's
    warehouse folder is used.
    """
    db = _ident(database)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    counts = []
    for name, df in tables.items():
        full = f"{db}.{_ident(name)}"
        df.write.mode("append").format("parquet").saveAsTable(full)
        counts.append((name, spark.table(full).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def write_jdbc(tables: dict[str, DataFrame], url: str, prefix: str = "",
               properties: dict[str, str] | None = None) -> DataFrame:
    """Append each table to ``prefix + name`` in a JDBC database.

    Returns table_name, written (rows sent, measured during the write) and
    read_back (rows counted in the database afterwards). Only flat columns of
    text, 64-bit integer and boolean types are sent, as the fact and
    dimensions are.
    """
    props = dict(properties or {})
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        target = prefix + name
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.jdbc(url, target, "append", props)
        back = spark.read.jdbc(url, target, properties=props).count()
        rows.append((name, int(obs.get.get("rows", 0)), back))
    return spark.createDataFrame(rows, "table_name string, written bigint, read_back bigint")
