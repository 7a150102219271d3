"""Bulk-load files, labels across repositories and similar issues against plain Python."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import defaultdict

import pytest

from hubstar.plans import bulkload, current, publish, shared_labels, similar_issues, warehouse
from tests.builders import issue, issues_frame, label, pull_request, prs_frame


def words(text):
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).lower())


@pytest.mark.parametrize("text", ["", "abcdefgh", "abcdefghi", "abcdefgé", "abcdefé!", "abcde€€", "abcdef€", "abcde😀x", "abcdefg😀", "😀😀😀"])
def test_cut_keeps_whole_characters(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(bulkload.cut_text("t", 8)).first()[0]
    assert got == text.encode()[:8].decode(errors="ignore")


def test_bulk_load(spark, odd, tmp_path):
    prs, issues = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("pull_requests", "issues"))
    root, limit = str(tmp_path / "out"), 20
    cut = lambda v: v.encode()[:limit].decode(errors="ignore") if isinstance(v, str) else v
    for _ in range(2):  # the second run's manifests name its own files only
        report = {(r.table_name, r.column_name): (r.cut_values, r.widest_bytes)
                  for r in bulkload.bulk_load_export(prs, issues, root, "2026-10-01", limit).collect()}
    for table, df in publish.warehouse_tables(prs, issues).items():
        with open(bulkload.manifest_path(root, "2026-10-01", table)) as f:
            files = [e["url"] for e in json.load(f)["entries"]]
        loaded, rows = spark.read.parquet(*files), df.collect()
        assert loaded.dtypes == df.dtypes
        assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(repr(tuple(map(cut, r))) for r in rows)
        for name, kind in df.dtypes:
            if kind == "string":
                texts = [r[name] for r in rows if r[name] is not None]
                assert report.pop((table, name)) == (sum(len(t.encode()) > limit for t in texts),
                                                     max((len(cut(t).encode()) for t in texts), default=None))
    assert not report
    empty = bulkload.bulk_load_export(prs.limit(0), issues.limit(0), str(tmp_path / "empty"), "2026-10-01").collect()
    assert len(empty) > 20 and {(r.cut_values, r.widest_bytes) for r in empty} == {(0, None)}
    with pytest.raises(ValueError):
        bulkload.bulk_load_export(prs, issues, root, "2026-10-01", 3)


def test_labels_across_repositories(spark, odd):
    made = prs_frame(spark, [
        pull_request(1, [label(1, "Bug"), label(2, " bug! ")]),
        pull_request(2, [label(3, "🐛 BUG"), label(4, "🐛")], url="https://api.example.test/repos/o/other/pulls/2"),
        pull_request(3, [label(5, "old")], updated_at="2024-01-01T00:00:00Z"), pull_request(3, None)])
    assert {r.name: (r.label_ids, r.prs, r.repos) for r in shared_labels.cross_repo_labels(made).collect()} == {
        "bug": ([1, 2, 3], 2, 2), "🐛": ([4], 1, 1), "old": ([5], 0, 0)}

    prs = spark.read.parquet(f"{odd}/pull_requests.parquet")
    names = {r.id: " ".join(words(r.name)) or r.name for r in warehouse.dim_labels_latest(prs).collect() if r.name is not None}
    want = {n: (sorted(i for i in names if names[i] == n), set(), set()) for n in names.values()}
    for r in current.latest_pull_requests(prs).collect():
        for i in set(r.label_ids or []) & set(names):
            want[names[i]][1].add(r.id)
            want[names[i]][2].add(r.repo)
    assert {r.name: (r.label_ids, r.prs, r.repos) for r in shared_labels.cross_repo_labels(prs).collect()} == {
        n: (ids, len(p - {None}), len(repos - {None})) for n, (ids, p, repos) in want.items()}


@pytest.mark.parametrize("block", [3, 1000])
def test_similar_issues(spark, block):
    made = [issue(i, title=t, body=b) for i, t, b in [
        (1, "crash on start", "the app stops"), (2, "Crash on START", None), (3, "the menu", "is slow"), (4, "", None),
        (5, "the crash", "log of the menu"), (6, "the start", "of the app"), (7, "the end", None), (8, "the app crash", "on exit")]]
    made += [issue(9, title="crash on start", url="https://api.example.test/repos/o/other/issues/9"),
             issue(10, pr_id=3, title="crash on start")]
    new = [issue(20, title="crash on start", body="unheard"), issue(21, title="the", body="the menu"), issue(22, title="", body=None),
           issue(23, title="crash", url="https://api.example.test/repos/o/none/issues/9"), issue(24, pr_id=4, title="crash")]
    bags = {r["id"]: (r["url"].split("/")[5], set(words(f"{r['title']} {r['body'] or ''}")))
            for r in made + new if r["pull_request"] is None}
    count = defaultdict(int)
    for i in range(1, 10):
        for w in bags[i][1]:
            count[w] += 1
    size = lambda bag: sum(math.log(1 + 9 / count[w]) for w in bag if count[w])
    want = {}
    for n in range(20, 24):
        scored = [(-size(bags[n][1] & bags[p][1]) / math.sqrt(size(bags[n][1]) * size(bags[p][1])), p)
                  for p in range(1, 10) if bags[p][0] == bags[n][0] and bags[n][1] & bags[p][1]]
        want |= {(n, p): -s for s, p in sorted((round(s, 12), p) for s, p in scored)[:5]}
    got = {(r.new_issue, r.past_issue): r.score for r in similar_issues.similar_past_issues(
        issues_frame(spark, new), issues_frame(spark, made), new_block=block, past_block=block).collect()}
    assert got == pytest.approx(want) and len(want) == 10
