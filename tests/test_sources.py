"""Reading exports: layouts, declared schemas, bad records and locations."""

from __future__ import annotations

import json

import pytest

from hubstar.sources.exports import read_json, read_pull_requests
from hubstar.sources.locations import bucket_uri, check_location


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_documents_layout_objects_and_arrays(spark, tmp_path):
    d = tmp_path / "docs"
    d.mkdir()
    _write(d / "a.json", json.dumps({"id": 1, "title": "one\r\nlínea"}, indent=2))
    _write(d / "b.json", json.dumps([{"id": 2}, {"id": 3}], indent=2))
    df = read_pull_requests(spark, str(d), fmt="json", layout="documents")
    rows = sorted((r["id"], r["title"]) for r in df.select("id", "title").collect())
    assert rows == [(1, "one\r\nlínea"), (2, None), (3, None)]
    assert len(df.columns) == 48


def test_lines_layout(spark, tmp_path):
    p = _write(tmp_path / "prs.jsonl", "\n".join(json.dumps({"id": i, "labels": []}) for i in range(5)))
    df = read_pull_requests(spark, p, fmt="json", layout="lines")
    assert df.count() == 5


def test_layout_is_required_for_json(spark, tmp_path):
    with pytest.raises(ValueError):
        read_pull_requests(spark, str(tmp_path), fmt="json")


def test_truncated_file_fails_fast(spark, tmp_path):
    p = _write(tmp_path / "bad.json", '{"id": 1, "title": "cut')
    with pytest.raises(Exception):
        read_pull_requests(spark, p, fmt="json", layout="documents").collect()


def test_wrong_type_fails_fast_and_permissive_keeps_row(spark, tmp_path):
    p = _write(tmp_path / "typed.jsonl", '{"id": 1, "number": "#12"}\n{"id": 2, "number": 3}\n')
    with pytest.raises(Exception):
        read_pull_requests(spark, p, fmt="json", layout="lines").collect()
    rows = read_pull_requests(spark, p, fmt="json", layout="lines", mode="PERMISSIVE").collect()
    assert sorted(r["number"] for r in rows if r["number"] is not None) == [3]


def test_batches_with_all_null_optional_objects_load(spark, tmp_path):
    p = _write(tmp_path / "nulls.jsonl", '{"id": 1, "milestone": null, "labels": []}\n')
    df = read_pull_requests(spark, p, fmt="json", layout="lines")
    assert df.select("milestone.id", "labels").first() == (None, [])


def test_inferred_schema_when_no_schema_given(spark, tmp_path):
    p = _write(tmp_path / "x.jsonl", '{"a": 1, "b": {"c": "x"}}\n')
    df = read_json(spark, p, "lines")
    assert df.schema.simpleString() == "struct<a:bigint,b:struct<c:string>>"


def test_locations():
    assert check_location("/data/prs") == "/data/prs"
    assert check_location("hdfs://nn/data") == "hdfs://nn/data"
    assert bucket_uri("bkt", "data/raw/prs") == "s3a://bkt/data/raw/prs/"
    assert bucket_uri("bkt") == "s3a://bkt/"
    for bad in (None, "", "hive://x/y", "s3a:///nobucket"):
        with pytest.raises(ValueError):
            check_location(bad)
    with pytest.raises(ValueError):
        bucket_uri("", "p")
