"""Landing, upsert and timing jobs against plain-Python versions, on tables with nulls and repeated rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from hubstar import jobs, schemas
from tests import brute
from tests.rawjson import classify_payload


@pytest.fixture(scope="module")
def lines(spark, odd):
    """Every raw line with its reason and, if it lands, its records."""
    found = []
    for row in spark.read.parquet(f"{odd}/raw_exports.parquet").collect():
        reason, n = classify_payload(row["payload"], schemas.entity_schema(row["entity"]))
        doc = json.loads(row["payload"]) if n else []
        found.append((row, reason, [doc] if isinstance(doc, dict) else doc))
    return found


def landed(lines, entity: str):
    """(row, element, record) of each landed record of an entity."""
    return [(row, i, record) for row, _, records in lines if row["entity"] == entity for i, record in enumerate(records, 1)]


def label_ids(record: dict) -> list | None:
    labels = record.get("labels")
    return None if labels is None else [x and x.get("id") for x in labels]


def rows_of(df) -> Counter:
    return Counter(map(repr, map(tuple, df.collect())))


def within(record: dict, outer: str, inner: str):
    return (record.get(outer) or {}).get(inner)


PR_FIELDS = ("id", "url", "number", "state", "title", "created_at", "updated_at", "closed_at", "merged_at", "merged")
ISSUE_FIELDS = ("id", "url", "number", "title", "state", "state_reason", "created_at", "updated_at", "closed_at")


def test_parsed_pull_requests(spark, odd, lines):
    want = [(r["file_path"], r["line_no"], i, r["received_at"], *(x.get(f) for f in PR_FIELDS), label_ids(x), within(x, "milestone", "id"))
            for r, i, x in landed(lines, "pull_request")]
    assert want and rows_of(jobs.parse_pull_request_exports(spark, odd)) == Counter(map(repr, want))


def test_parsed_issues(spark, odd, lines):
    want = [(r["file_path"], r["line_no"], i, r["received_at"], *(x.get(f) for f in ISSUE_FIELDS), within(x, "pull_request", "url"),
             label_ids(x), within(x, "milestone", "id")) for r, i, x in landed(lines, "issue")]
    assert want and rows_of(jobs.parse_issue_exports(spark, odd)) == Counter(map(repr, want))


def test_quarantined_lines(spark, odd, lines):
    want = [(r["file_path"], r["line_no"], r["entity"], r["received_at"], reason, r["payload"]) for r, reason, _ in lines if reason]
    assert want and rows_of(jobs.quarantine_bad_exports(spark, odd)) == Counter(map(repr, want))


def test_late_arrivals(spark, odd, lines):
    lags = defaultdict(list)
    for entity in ("pull_request", "issue"):
        for row, _, record in landed(lines, entity):
            updated = brute.ts(record.get("updated_at"))
            lags[entity, row["received_at"].date()].append(None if updated is None else brute.hours(updated, row["received_at"]))
    want = {key: (len(own), sum(x is not None and x > 24 for x in own), own.count(None),
                  max((x for x in own if x is not None), default=None)) for key, own in lags.items()}
    got = {(r["entity"], r["received_day"]): tuple(r)[2:] for r in jobs.late_arrivals_report(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][:3] == values[:3] and got[key][3] == pytest.approx(values[3])


def order(value):
    """A value of a row as a key: null lowest, then structs and arrays part by part."""
    if value is None:
        return (0,)
    return (1, tuple(map(order, value)) if isinstance(value, (list, tuple)) else value)


def shaped(value, kind):
    """A parsed JSON value in the shape of a row of its declared type."""
    if value is None:
        return None
    if kind.typeName() == "struct":
        return tuple(shaped(value.get(f.name), f.dataType) for f in kind.fields)
    return [shaped(x, kind.elementType) for x in value] if kind.typeName() == "array" else value


@pytest.mark.parametrize("entity, table, job, fields", [
    ("pull_request", "pull_requests", jobs.upsert_current_pull_requests,
     ("id", "number", "url", "state", "updated_at", "closed_at", "merged")),
    ("issue", "issues", jobs.upsert_current_issues,
     ("id", "number", "url", "state", "state_reason", "updated_at", "closed_at", "pull_request"))])
def test_current_rows(spark, odd, lines, entity, table, job, fields):
    schema = schemas.entity_schema(entity)
    best = {}
    exported = [(None, None, None, r.asDict(recursive=True), "export") for r in spark.read.parquet(f"{odd}/{table}.parquet").collect()]
    raw = [(r["received_at"], r["line_no"], i, x, "raw") for r, i, x in landed(lines, entity)]
    for received, line, element, record, source in exported + raw:
        if record.get("id") is not None:
            rank = order([brute.ts(record.get("updated_at")), source == "raw", received, line, element, shaped(record, schema)])
            if record["id"] not in best or rank > best[record["id"]][0]:
                best[record["id"]] = rank, record, source
    view = lambda x: [within(x, f, "url") if f == "pull_request" else x.get(f) for f in fields]
    want = [(*view(x), label_ids(x), within(x, "milestone", "id"), source) for _, x, source in best.values()]
    assert rows_of(job(spark, odd)) == Counter(map(repr, want))


def test_parsed_timestamps(spark, odd):
    rows = jobs.parse_timestamps(spark, odd).collect()
    fact = jobs.fact_pr_issues(spark, odd)
    texts = [c for c in rows[0].asDict() if c.endswith("_at")]
    assert len(texts) == 7 and Counter(tuple(r[c] for c in ("pr_id", "pr_label_id", "issue_id", *texts)) for r in rows) == Counter(
        map(tuple, fact.select("pr_id", "pr_label_id", "issue_id", *texts).collect()))
    values = {(r[c], r[f"{c}_ts"]) for r in rows for c in texts}
    assert all(parsed == brute.ts(text) for text, parsed in values)
    assert any(text and parsed is None for text, parsed in values)


def test_closing_lead_time(spark, odd):
    prs = {r["id"]: r for r in brute.latest_prs(odd)}
    issues = {r["id"]: r for r in brute.latest_issues(odd)}
    want = {}
    for ref in jobs.body_references(spark, odd).collect():
        if ref["source_kind"] == "pull_request" and ref["closing"] and ref["target_issue_id"] is not None:
            pr, issue = prs[ref["source_id"]], issues[ref["target_issue_id"]]
            merged, created = brute.ts(pr["merged_at"]), brute.ts(issue["created_at"])
            if pr["merged"] and merged and created:
                want[pr["id"], issue["id"]] = brute.repo(issue["url"]), brute.hours(created, merged)
    got = {(r["pr_id"], r["issue_id"]): (r["repo"], r["lead_hours"]) for r in jobs.closing_lead_time(spark, odd).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k][0] == repo and got[k][1] == pytest.approx(hours) for k, (repo, hours) in want.items())
