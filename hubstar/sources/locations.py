"""Validating storage locations before any Spark work starts."""

from __future__ import annotations

import re

# URI schemes of the Hadoop filesystems a job may read or write.
KNOWN_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss", "wasb", "wasbs", "viewfs")

_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*)://")


def check_location(uri: str | None) -> str:
    """Return ``uri`` if it names a usable location, else raise ValueError.

    A plain absolute or relative path is a local or default-filesystem path;
    a URI must use one of ``KNOWN_SCHEMES``. Raising here, before a session
    builds any plan, keeps a typo from costing a cluster job.
    """
    if uri is None or not str(uri).strip():
        raise ValueError("a location is required")
    uri = str(uri)
    m = _SCHEME.match(uri)
    if m and m.group(1).lower() not in KNOWN_SCHEMES:
        raise ValueError(f"unknown location kind {m.group(1)!r} in {uri!r}")
    if m and m.group(1).lower() not in ("file", "viewfs") and not uri[m.end():].split("/")[0]:
        raise ValueError(f"location {uri!r} names no bucket or host")
    return uri


def bucket_uri(bucket: str, prefix: str | None = None, scheme: str = "s3a") -> str:
    """``<scheme>://<bucket>/<prefix>/``; no prefix means the bucket root."""
    if not bucket:
        raise ValueError("a bucket is required")
    path = (prefix or "").strip("/")
    return check_location(f"{scheme}://{bucket}/{path + '/' if path else ''}")
