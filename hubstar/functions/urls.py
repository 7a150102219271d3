"""Repository names from API URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPO_IN_URL = r"/repos/([^/]+/[^/]+)"


def repo_of(url: str | Column) -> Column:
    """'owner/name': the two path segments after '/repos/' in an API URL (null if absent)."""
    url = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.regexp_extract(url, _REPO_IN_URL, 1), F.lit(""))
