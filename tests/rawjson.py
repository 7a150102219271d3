"""Brute-force landing rules in plain Python, used as an independent reference in tests."""

from __future__ import annotations

import json

from pyspark.sql import types as T


def _value_ok(value, dt: T.DataType) -> bool:
    if value is None:
        return True
    if isinstance(dt, T.StringType):
        return True
    if isinstance(dt, T.LongType):
        return (isinstance(value, int) and not isinstance(value, bool)
                and -(2 ** 63) <= value < 2 ** 63)
    if isinstance(dt, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dt, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(_value_ok(value.get(f.name), f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return isinstance(value, list) and all(_value_ok(v, dt.elementType) for v in value)
    raise TypeError(dt)


def classify_payload(payload: str | None, schema: T.StructType) -> tuple[str | None, int]:
    """(reason or None, number of records) for one raw line."""
    if payload is None:
        return "null", 0
    if payload.strip(" \t\r\n\f\v") == "":
        return "empty", 0
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed", 0
    if isinstance(doc, dict):
        records = [doc]
    elif isinstance(doc, list) and doc and all(isinstance(x, dict) for x in doc):
        records = doc
    else:
        return "not_record", 0
    for r in records:
        if not _value_ok(r, schema):
            return "bad_type", 0
    return None, len(records)
