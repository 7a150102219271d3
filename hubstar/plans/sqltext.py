"""Shared fragments for the DuckDB reference SQL that sits beside each plan."""

from __future__ import annotations

from hubstar import schemas


def ts(col: str) -> str:
    """DuckDB: parse an export timestamp to a UTC instant, null when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z') "
        f"THEN try_strptime({col}, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) END)"
    )


def repo(col: str) -> str:
    """DuckDB: 'owner/name' after '/repos/' in an API URL."""
    return f"nullif(regexp_extract({col}, '/repos/([^/]+/[^/]+)', 1), '')"


def hours(start: str, end: str) -> str:
    """DuckDB: fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000.0)"


def latest(table: str, extra_order: str = "") -> str:
    """DuckDB: the latest copy per id of a table (parsed updated_at, then row values)."""
    order = f"{ts('updated_at')} DESC NULLS LAST" + (f", {extra_order}" if extra_order else "")
    return (f"(SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1)")


def _tie_order(columns: list[str]) -> str:
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in columns)


def latest_prs() -> str:
    return latest("pull_requests", _tie_order(schemas.PULL_REQUEST_COLUMNS))


def latest_issues() -> str:
    return latest("issues", _tie_order(schemas.ISSUE_COLUMNS))
