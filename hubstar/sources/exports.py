"""Reading PR and issue exports with their declared schemas.

Exports arrive as Parquet (the landed, splittable form) or as JSON: either one
document per file (an object, or an array of objects) or JSON Lines. The
layout is stated by the caller because it cannot be detected safely: reading
JSON Lines as documents silently keeps only each file's first record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hubstar import schemas
from hubstar.sources.locations import check_location

LAYOUTS = ("documents", "lines")
MODES = ("FAILFAST", "PERMISSIVE", "DROPMALFORMED")


def read_json(spark: SparkSession, uri: str, layout: str, schema: T.StructType | None = None,
              mode: str = "FAILFAST") -> DataFrame:
    """Read a file or folder of JSON.

    ``layout='documents'``: each file holds one JSON value; a top-level object
    is one row, a top-level array one row per element. ``layout='lines'``: one
    JSON object per line, splittable across tasks. With ``schema`` the read is
    typed and needs no inference pass; without it Spark infers one schema over
    all files. ``mode='FAILFAST'`` (default) stops at the first malformed or
    wrongly typed record instead of turning it into a row of nulls.
    """
    check_location(uri)
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    reader = spark.read.option("mode", mode).option("multiLine", layout == "documents")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


def read_pull_requests(spark: SparkSession, uri: str, fmt: str = "parquet",
                       layout: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """Pull-request exports typed with the declared 48-field schema."""
    return _read_entity(spark, uri, schemas.pull_request_schema(), fmt, layout, mode)


def read_issues(spark: SparkSession, uri: str, fmt: str = "parquet",
                layout: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """Issue exports typed with the declared 31-field schema."""
    return _read_entity(spark, uri, schemas.issue_schema(), fmt, layout, mode)


def _read_entity(spark: SparkSession, uri: str, schema: T.StructType, fmt: str,
                 layout: str | None, mode: str) -> DataFrame:
    check_location(uri)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(uri)
    if fmt == "json":
        if layout is None:
            raise ValueError("JSON exports need layout='documents' or layout='lines'")
        return read_json(spark, uri, layout, schema, mode)
    raise ValueError(f"unknown format {fmt!r}")


def read_raw_exports(spark: SparkSession, uri: str) -> DataFrame:
    """The landing log of received JSON lines."""
    return spark.read.schema(schemas.raw_export_schema()).parquet(check_location(uri))


def read_export_manifests(spark: SparkSession, uri: str) -> DataFrame:
    """The exporter's delivery manifests."""
    return spark.read.schema(schemas.export_manifest_schema()).parquet(check_location(uri))


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"
