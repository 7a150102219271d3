"""The relational warehouse, trends and redelivery requests against plain Python, on tables with nulls and repeated rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from statistics import median

import pytest

from hubstar import schemas
from hubstar.plans import current, redelivery, relational, trends, warehouse
from hubstar.session import working_tables
from tests import brute
from tests.builders import issue, issues_frame, label, prs_frame, pull_request
from tests.rawjson import classify_payload


@pytest.fixture(scope="module")
def tables(spark, odd):
    return [spark.read.parquet(f"{odd}/{t}.parquet") for t in ("pull_requests", "issues")]


@pytest.fixture(scope="module")
def rows(tables):
    return [[r.asDict(recursive=True) for r in df.collect()] for df in tables]


def at(record, *path):
    """A nested value, null if anything on the way is."""
    for name in path:
        record = record and record.get(name)
    return record


def order(*values):
    """A key in which null is lowest."""
    return tuple((v is not None, 0 if v is None else [order(x) for x in v] if isinstance(v, list) else v) for v in values)


def latest(records):
    """The latest copy per id by time; copies of one time agree in what these tests read."""
    best = {}
    for r in records:
        if r["id"] not in best or order(brute.ts(r["updated_at"])) > order(brute.ts(best[r["id"]]["updated_at"])):
            best[r["id"]] = r
    return best


def test_users(tables, rows):
    best, opened = {}, [defaultdict(set), defaultdict(set)]
    for kind, records in enumerate(rows):
        for r in records:
            shown = [r["user"], r["assignee"], at(r, "milestone", "creator"), *(r["assignees"] or [])]
            if kind == 0:
                shown += [*(r["requested_reviewers"] or []), *(at(r, side, *path) for side in ("head", "base") for path in (("user",), ("repo", "owner")))]
            for u in shown:
                if at(u, "id") is not None:
                    fields = [u[c] for c in ("login", "type", "site_admin", "html_url")]
                    rank = order(brute.ts(r["updated_at"]), *fields)
                    if u["id"] not in best or rank > best[u["id"]][0]:
                        best[u["id"]] = rank, fields
            if kind == 0 or r["pull_request"] is None:
                opened[kind][at(r, "user", "id")].add(r["id"])
    want = {(u, *fields, len(opened[0][u]), len(opened[1][u])) for u, (_, fields) in best.items()}
    found = list(map(tuple, relational.dim_users(*tables).collect()))
    assert len(found) == len(want) and set(found) == want


def test_repositories(tables, rows):
    best = {}
    for r in rows[0]:
        for repo in (at(r, "base", "repo"), at(r, "head", "repo")):
            if at(repo, "id") is not None:
                fields = [repo["full_name"], at(repo, "owner", "id"), repo["language"], at(repo, "license", "spdx_id"),
                          repo["default_branch"], repo["visibility"], repo["fork"], repo["topics"]]
                rank = order(brute.ts(r["updated_at"]), *fields)
                if repo["id"] not in best or rank > best[repo["id"]][0]:
                    best[repo["id"]] = rank, fields
    found = {r["id"]: list(r)[1:] for r in relational.dim_repositories(tables[0]).collect()}
    assert found == {i: fields for i, (_, fields) in best.items()}


def test_relational_warehouse(spark, tables, rows, tmp_path):
    relational.build_relational_warehouse(*tables, str(tmp_path), "2026-10-01")
    counts = {r["table_name"]: r["rows"] for r in relational.build_relational_warehouse(*tables, str(tmp_path), "2026-10-01").collect()}
    written = {name: spark.read.parquet(f"{tmp_path}/2026-10-01/{name}") for name in counts}
    assert len(counts) == 12 and {name: df.count() for name, df in written.items()} == counts
    assert counts["pull_requests"] == current.latest_pull_requests(tables[0]).count()
    assert counts["issues"] == current.latest_issues(tables[1]).count()

    prs, issues = map(latest, rows)
    ids = lambda r, name: {x["id"] for x in r[name] or [] if at(x, "id") is not None}
    want = {
        "pull_request_labels": {(r["id"], x) for r in prs.values() for x in ids(r, "labels")},
        "issue_labels": {(r["id"], x) for r in issues.values() for x in ids(r, "labels")},
        "pull_request_assignees": {(r["id"], x) for r in prs.values() for x in ids(r, "assignees")},
        "issue_assignees": {(r["id"], x) for r in issues.values() for x in ids(r, "assignees")},
        "pull_request_reviewers": {(r["id"], x) for r in prs.values() for x in ids(r, "requested_reviewers")},
        "pull_request_issues": {(p["id"], i["id"]) for i in issues.values() for p in prs.values()
                                if p["url"] is not None and p["url"] == at(i, "pull_request", "url")},
    }
    for name, pairs in want.items():
        found = list(map(tuple, written[name].collect()))
        assert pairs and len(found) == len(pairs) and set(found) == pairs, name
    entities = {"label_id": "labels", "user_id": "users", "issue_id": "issues", "pull_request_id": "pull_requests"}
    for name in want:
        for column in written[name].columns:
            known = [r["id"] for r in written[entities[column]].select("id").collect()]
            assert len(known) == len(set(known)) and {r[column] for r in written[name].collect()} <= set(known)


def test_tied_copies_are_compared_once_for_all_tables(spark):
    prs = prs_frame(spark, [pull_request(1, [label(1, "a")]), pull_request(1, [label(2, "b")])])
    with working_tables(spark):
        found = relational.relational_tables(prs, issues_frame(spark, [issue(5, pr_id=1)]))
        assert [tuple(r) for r in found["pull_request_labels"].collect()] == [(1, 2)]
        for name in ("pull_requests", "pull_request_labels", "pull_request_assignees", "pull_request_reviewers"):
            assert "Aggregate" not in found[name]._jdf.queryExecution().executedPlan().toString(), name


def test_label_usage_adds_up(tables, rows):
    want = Counter()
    for r in latest(rows[0]).values():
        created = brute.ts(r["created_at"])
        if created:
            want.update({(x["id"], created.date().replace(day=1)) for x in r["labels"] or [] if at(x, "id") is not None})
    assert {(r["label_id"], r["month"]): r["prs"] for r in trends.label_usage_by_month(tables[0]).collect()} == want


def test_review_latency(tables, rows):
    asked = {}
    for r in rows[0]:
        seen = brute.ts(r["updated_at"])
        if seen and any(x is not None for x in [*(r["requested_reviewers"] or []), *(r["requested_teams"] or [])]):
            asked[r["id"]] = min(seen, asked.get(r["id"], seen))
    hours = defaultdict(list)
    for i, r in latest(rows[0]).items():
        if i in asked and brute.ts(r["created_at"]):
            hours[brute.repo(r["url"])].append(brute.hours(brute.ts(r["created_at"]), asked[i]))
    found = {r["repo"]: (r["prs"], r["median_hours"]) for r in trends.repo_review_latency(tables[0]).collect()}
    assert hours and found == {repo: (len(own), pytest.approx(median(own))) for repo, own in hours.items()}


def test_retention(tables, rows):
    months = defaultdict(set)
    for r in rows[0] + rows[1]:
        created, author = brute.ts(r["created_at"]), at(r, "user", "id")
        if created and author is not None:
            months[author].add(created.date().replace(day=1))
    index = lambda d: d.year * 12 + d.month
    want = Counter((min(own), index(m) - index(min(own))) for own in months.values() for m in own)
    found = trends.contributor_retention(*tables).collect()
    assert {(r["cohort"], r["months_since"]): r["authors"] for r in found} == want
    assert all(r["share"] == r["authors"] / want[r["cohort"], 0] for r in found)


def requests(raw: list[tuple], manifests: list[tuple]) -> set[tuple]:
    """Runs of lines to send again, line by line."""
    safe, seen, size = set(), set(), defaultdict(int)
    for path, line, entity, payload in raw:
        size[path] = max(size[path], line)
        seen.add((path, line))
        if classify_payload(payload, schemas.entity_schema(entity))[0] is None:
            safe.add((path, line))
    for path, count in manifests:
        size[path] = max(size[path], count)
    found = set()
    for path, n in size.items():
        run = None
        for line in range(1, n + 2):
            reason = None if line > n or (path, line) in safe else "rejected" if (path, line) in seen else "absent"
            if run and run[1] != reason:
                found.add((path, run[0], line - 1, run[1]))
                run = None
            if reason and not run:
                run = line, reason
    return found


def test_redelivery_requests(spark, odd):
    raw, manifests = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("raw_exports", "export_manifests"))
    lines = [tuple(r) for r in raw.select("file_path", "line_no", "entity", "payload").collect()]
    counts = [tuple(r) for r in manifests.select("file_path", "record_count").collect()]
    found = list(map(tuple, redelivery.redelivery_requests(raw, manifests).collect()))
    assert found and len(found) == len(set(found)) and set(found) == requests(lines, counts)


def test_redelivery_of_invented_files(spark):
    good, bad = json.dumps({"id": 1}), "{"
    lines = [("a", 2, good), ("a", 3, bad), ("a", 4, bad), ("a", 4, good), ("a", 5, bad), ("a", 6, None), ("b", 1, good), ("b", 0, bad)]
    lines = [(path, line, "issue", payload) for path, line, payload in lines]
    manifests = [("a", 9), ("a", 7), ("b", 1), ("c", 3), ("d", 0), ("e", -1)]
    raw = spark.createDataFrame(lines, "file_path string, line_no long, entity string, payload string")
    got = redelivery.redelivery_requests(raw, spark.createDataFrame(manifests, "file_path string, record_count long"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, 1, "absent"), ("a", 3, 3, "rejected"), ("a", 5, 6, "rejected"), ("a", 7, 9, "absent"), ("c", 1, 3, "absent")]
    assert warehouse.FACT_COLUMNS and got.columns == ["file_path", "first_line", "last_line", "reason"]
