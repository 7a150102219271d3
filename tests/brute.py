"""Plain-Python versions of analytics, over rows fetched with DuckDB, as independent references."""

from __future__ import annotations

import datetime as dt
import re

from hubstar.plans import sqltext as sq
from tests.oracle import duck

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$")


def ts(text):
    if text is None or not ISO.match(text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = text[20:-1] if "." in text else ""
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def repo(url):
    m = re.search(r"/repos/([^/]+/[^/]+)", url or "")
    return m.group(1) if m else None


def hours(a, b):
    return (b - a).total_seconds() / 3600.0


def fetch(folder, sql):
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def latest_prs(folder):
    return fetch(folder, f"SELECT * FROM {sq.latest_prs()}")


def latest_issues(folder):
    return fetch(folder, f"SELECT * FROM {sq.latest_issues()}")


def all_prs(folder):
    return fetch(folder, "SELECT * FROM pull_requests")


def all_issues(folder):
    return fetch(folder, "SELECT * FROM issues")
