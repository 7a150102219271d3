"""History jobs and latest dimensions against plain-Python versions."""

from __future__ import annotations

import collections

import pytest

from hubstar import jobs, schemas
from tests import brute
from tests.brute import repo, ts

TABLES = ["small", "odd"]


def _key(v):
    """Sort key with nulls lowest, for the tie-break rules on scalar values."""
    return (v is not None, v)


@pytest.mark.parametrize("tables", TABLES)
def test_label_history(spark, request, tables):
    folder = request.getfixturevalue(tables)
    obs = collections.defaultdict(set)
    for p in brute.all_prs(folder):
        t = ts(p["updated_at"])
        if t:
            for lab in p["labels"] or []:
                if lab and lab["id"] is not None:
                    obs[lab["id"]].add((t, (lab["name"], lab["color"], lab["description"], lab["default"])))
    want = {}
    for lid, xs in obs.items():
        runs = []
        for t, ver in sorted(xs, key=lambda o: (o[0], tuple(_key(v) for v in o[1]))):
            if not runs or runs[-1][1] != ver:
                runs.append((t, ver))
        for i, (t, ver) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            want[(lid, i + 1)] = (*ver, t, nxt, nxt is None)
    got = {(r["label_id"], r["version_no"]): (r["name"], r["color"], r["description"], r["is_default"],
                                              r["valid_from"], r["valid_to"], r["is_current"])
           for r in jobs.label_history(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_pr_version_changes_count_and_fields(spark, request, tables):
    folder = request.getfixturevalue(tables)
    distinct = collections.defaultdict(set)
    for p in brute.all_prs(folder):
        distinct[p["id"]].add(repr(sorted(p.items())))
    want_pairs = sum(len(v) - 1 for v in distinct.values())
    got = jobs.pr_version_changes(spark, folder).collect()
    assert len(got) == want_pairs
    names = set(schemas.PULL_REQUEST_COLUMNS)
    for r in got:
        assert r["changed"] == sorted(r["changed"]) and set(r["changed"]) <= names and r["changed"]


@pytest.mark.parametrize("tables", TABLES)
def test_dim_labels_latest(spark, request, tables):
    folder = request.getfixturevalue(tables)
    best = {}
    for p in brute.all_prs(folder):
        t = ts(p["updated_at"])
        for lab in p["labels"] or []:
            if lab and lab["id"] is not None:
                vals = [lab[c] for c in ("color", "default", "description", "name", "node_id", "url")]
                key = (_key(t), tuple(_key(v) for v in vals))
                if lab["id"] not in best or key > best[lab["id"]][0]:
                    best[lab["id"]] = (key, lab)
    got = {r["id"]: (r["name"], r["color"]) for r in jobs.dim_labels_latest(spark, folder).collect()}
    assert got == {k: (v[1]["name"], v[1]["color"]) for k, v in best.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_milestone_progress(spark, request, tables):
    folder = request.getfixturevalue(tables)
    prs = brute.all_prs(folder)
    as_of = max(t for t in (ts(p["updated_at"]) for p in prs) if t)
    got = {r["milestone_id"]: r for r in jobs.milestone_progress(spark, folder).collect()}
    ids = {p["milestone"]["id"] for p in prs if p["milestone"] and p["milestone"]["id"] is not None}
    assert set(got) == ids
    for r in got.values():
        total = (r["open_issues"] or 0) + (r["closed_issues"] or 0) if r["open_issues"] is not None and r["closed_issues"] is not None else None
        if total:
            assert abs(r["percent_complete"] - 100.0 * r["closed_issues"] / total) < 1e-9
        else:
            assert r["percent_complete"] is None
        assert r["overdue"] == bool(r["state"] == "open" and r["due_on"] is not None and r["due_on"] < as_of)


@pytest.mark.parametrize("tables", TABLES)
def test_unmatched_links_and_draft_conversions_shape(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pr_urls = {p["url"] for p in brute.all_prs(folder)}
    want = {(i["id"], i["pull_request"]["url"]) for i in brute.all_issues(folder)
            if i["pull_request"] and i["pull_request"]["url"] is not None and i["pull_request"]["url"] not in pr_urls}
    got = jobs.unmatched_issue_links(spark, folder).collect()
    assert {(r["id"], r["pull_request_url"]) for r in got} == want
    for r in got:
        assert r["slash_only"] == (r["pull_request_url"].endswith("/") and r["pull_request_url"][:-1] in pr_urls)
        assert r["repo"] == repo(r["pull_request_url"]) or r["repo"] is not None


@pytest.mark.parametrize("tables", TABLES)
def test_pr_version_changes_exact_where_times_differ(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = collections.defaultdict(dict)
    for p in brute.all_prs(folder):
        rows[p["id"]][repr(sorted(p.items()))] = p
    want, clear_ids = [], set()
    for pid, copies in rows.items():
        copies = list(copies.values())
        times = [ts(c["updated_at"]) for c in copies]
        if len(set(times)) < len(times):
            continue
        clear_ids.add(pid)
        ordered = sorted(copies, key=lambda c: (ts(c["updated_at"]) is not None, ts(c["updated_at"]) or 0))
        for a, b in zip(ordered, ordered[1:]):
            changed = sorted(k for k in schemas.PULL_REQUEST_COLUMNS if a[k] != b[k])
            want.append((pid, a["updated_at"], b["updated_at"], tuple(changed)))
    got = [(r["id"], r["from_updated_at"], r["to_updated_at"], tuple(r["changed"]))
           for r in jobs.pr_version_changes(spark, folder).collect() if r["id"] in clear_ids]
    assert sorted(got) == sorted(want)


def test_label_history_table_extends(spark, small, tmp_path):
    from pyspark.sql import functions as F
    from hubstar.plans import history
    prs = spark.read.parquet(f"{small}/pull_requests.parquet")
    cut = "2024-01-01T00:00:00Z"
    early = prs.where(F.col("updated_at") < cut)
    root = str(tmp_path / "labels")
    first = history.extend_label_history(early, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, history.label_history(early).collect()))
    # A later run with every copy (old ones included) extends to the full history.
    full = history.extend_label_history(prs, root)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, history.label_history(prs).collect()))
    again = history.extend_label_history(prs, root)
    assert again.count() == full.count()
    assert spark.read.parquet(f"{root}/observations").count() == history.label_observations(prs).distinct().count()
