"""Small hand-built PR and issue records for unit tests (invented values, not real accounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubstar import schemas


def label(lid, name, color="ededed", description=""):
    return {"id": lid, "node_id": f"L{lid}", "url": f"https://api.example.test/labels/{lid}",
            "name": name, "color": color, "default": False, "description": description}


def milestone(mid, open_issues=10, updated_at="2024-01-01T00:00:00Z", creator="alice"):
    return {"url": f"https://api.example.test/repos/o/r/milestones/{mid}", "html_url": None,
            "labels_url": None, "id": mid, "node_id": f"M{mid}", "number": mid, "title": f"m{mid}",
            "description": None, "creator": {"login": creator}, "open_issues": open_issues,
            "closed_issues": 1, "state": "open", "created_at": "2023-01-01T00:00:00Z",
            "updated_at": updated_at, "due_on": None, "closed_at": None}


def pull_request(pid, labels, ms=None, updated_at="2024-02-01T00:00:00Z", **extra):
    row = {name: None for name in schemas.PULL_REQUEST_COLUMNS}
    row.update({"id": pid, "url": f"https://api.example.test/repos/o/r/pulls/{pid}", "number": pid,
                "state": "open", "title": f"PR {pid}", "user": {"login": "bob", "type": "User"},
                "created_at": "2024-01-01T00:00:00Z", "updated_at": updated_at,
                "labels": labels, "milestone": ms, "merged": False, "draft": False})
    row.update(extra)
    return row


def issue(iid, pr_id=None, pr_url=None, labels=None, updated_at="2024-02-01T00:00:00Z", **extra):
    row = {name: None for name in schemas.ISSUE_COLUMNS}
    link = pr_url or (f"https://api.example.test/repos/o/r/pulls/{pr_id}" if pr_id else None)
    row.update({"id": iid, "url": f"https://api.example.test/repos/o/r/issues/{iid}", "number": iid,
                "title": f"Issue {iid}", "state": "open", "user": {"login": "carol"},
                "created_at": "2024-01-01T00:00:00Z", "updated_at": updated_at,
                "labels": labels, "pull_request": {"url": link} if link else None})
    row.update(extra)
    return row


def _fill(value, dtype):
    """Recursively complete dicts so they match the declared struct types."""
    from pyspark.sql import types as T
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return {f.name: _fill(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [_fill(v, dtype.elementType) for v in value]
    return value


def frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    data = [tuple(_fill(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def prs_frame(spark, rows):
    return frame(spark, rows, schemas.pull_request_schema())


def issues_frame(spark, rows):
    return frame(spark, rows, schemas.issue_schema())
