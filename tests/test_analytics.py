"""Analytics without reference SQL, checked against plain-Python versions on the tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
import regex
from pyspark.sql import functions as F

from hubstar import jobs
from hubstar.functions.text import CLOSING_KEYWORDS
from tests import brute
from tests.brute import hours, repo, ts

TABLES = ["small", "odd"]


def _ids(labels):
    return sorted({l["id"] for l in labels or [] if l and l["id"] is not None})


@pytest.mark.parametrize("tables", TABLES)
def test_weekly_merge_throughput(spark, request, tables):
    folder = request.getfixturevalue(tables)
    weeks = collections.Counter()
    for p in brute.latest_prs(folder):
        m = ts(p["merged_at"])
        if p["merged"] and m:
            d = m.date()
            weeks[(repo(p["url"]), d - dt.timedelta(days=d.weekday()))] += 1
    want = {}
    for r in {k[0] for k in weeks}:
        ws = sorted(w for (rr, w) in weeks if rr == r)
        w, hist = ws[0], []
        while w <= ws[-1]:
            n = weeks.get((r, w), 0)
            hist.append(n)
            want[(r, w)] = (n, sum(hist[-4:]) / 4.0)
            w += dt.timedelta(days=7)
    got = {(r["repo"], r["week_start"]): (r["merged"], round(r["rolling_4w_avg"], 9))
           for r in jobs.weekly_merge_throughput(spark, folder).collect()}
    assert got == {k: (v[0], round(v[1], 9)) for k, v in want.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_open_backlog_daily(spark, request, tables):
    folder = request.getfixturevalue(tables)
    end = max(t for t in (ts(p["updated_at"]) for p in brute.all_prs(folder)) if t).date()
    spans = collections.defaultdict(list)
    for p in brute.latest_prs(folder):
        c = ts(p["created_at"])
        if c:
            cl = ts(p["closed_at"])
            spans[repo(p["url"])].append((c.date(), cl.date() if cl else None))
    got = {(r["repo"], r["day"]): r["open_prs"] for r in jobs.open_backlog_daily(spark, folder).collect()}
    n = 0
    for r, s in spans.items():
        day = min(a for a, _ in s)
        while day <= end:
            want = sum(1 for a, b in s if a <= day and (b is None or b > day))
            assert got[(r, day)] == want
            day += dt.timedelta(days=1)
            n += 1
    assert len(got) == n


@pytest.mark.parametrize("tables", TABLES)
def test_label_cooccurrence_and_top_labels(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs, per_repo = collections.Counter(), collections.defaultdict(collections.Counter)
    for p in brute.latest_prs(folder):
        ids = _ids(p["labels"])
        for i, a in enumerate(ids):
            per_repo[repo(p["url"])][a] += 1
            for b in ids[i + 1:]:
                pairs[(a, b)] += 1
    got = {(r["label_a"], r["label_b"]): r["prs"] for r in jobs.label_cooccurrence(spark, folder).collect()}
    assert got == dict(pairs)
    top = {(r["repo"], r["rank"]): (r["label_id"], r["prs"]) for r in jobs.top_labels_per_repo(spark, folder).collect()}
    want = {}
    for r, c in per_repo.items():
        for k, (lid, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3], start=1):
            want[(r, k)] = (lid, n)
    assert top == want


@pytest.mark.parametrize("tables", TABLES)
def test_new_contributors(spark, request, tables):
    folder = request.getfixturevalue(tables)
    merged = {p["id"]: p["merged"] for p in brute.latest_prs(folder)}
    first = {}
    for p in brute.all_prs(folder):
        c = ts(p["created_at"])
        if c:
            key = (repo(p["url"]), (p["user"] or {}).get("login"))
            cand = (c, p["id"])
            if key not in first or cand < first[key]:
                first[key] = cand
    want = collections.defaultdict(lambda: [0, 0])
    for (r, _), (c, pid) in first.items():
        w = want[(r, c.date().replace(day=1))]
        w[0] += 1
        w[1] += 1 if merged.get(pid) else 0
    got = {(r["repo"], r["month"]): [r["new_authors"], r["first_merged"]]
           for r in jobs.new_contributors(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("tables", TABLES)
def test_stale_open_and_label_stats(spark, request, tables):
    folder = request.getfixturevalue(tables)
    as_of = max(t for t in (ts(p["updated_at"]) for p in brute.all_prs(folder)) if t)
    latest = brute.latest_prs(folder)
    want = {}
    for p in latest:
        u = ts(p["updated_at"])
        if p["state"] == "open" and u and (as_of - u) > dt.timedelta(days=30):
            want[p["id"]] = (as_of - u).days
    got = {r["id"]: r["days_idle"] for r in jobs.stale_open_pull_requests(spark, folder).collect()}
    assert got == want
    stats = collections.defaultdict(list)
    for p in latest:
        if p["state"] == "closed":
            for lid in _ids(p["labels"]):
                c, m = ts(p["created_at"]), ts(p["merged_at"])
                stats[lid].append((bool(p["merged"]), hours(c, m) if p["merged"] and c and m else None))
    got = {r["label_id"]: r for r in jobs.label_merge_stats(spark, folder).collect()}
    assert set(got) == set(stats)
    for lid, xs in stats.items():
        hs = sorted(h for _, h in xs if h is not None)
        med = None if not hs else (hs[len(hs) // 2] if len(hs) % 2 else (hs[len(hs) // 2 - 1] + hs[len(hs) // 2]) / 2)
        g = got[lid]
        assert g["closed_prs"] == len(xs) and g["merged_prs"] == sum(m for m, _ in xs)
        assert (g["median_hours_to_merge"] is None) == (med is None)
        if med is not None:
            assert math.isclose(g["median_hours_to_merge"], med, rel_tol=1e-9)


@pytest.mark.parametrize("tables", TABLES)
def test_author_activity_and_reviewers(spark, request, tables):
    folder = request.getfixturevalue(tables)
    latest = brute.latest_prs(folder)
    act = collections.defaultdict(lambda: [0, 0, 0, 0])
    rev = collections.defaultdict(lambda: [set(), set(), None])
    for p in latest:
        c = ts(p["created_at"])
        if c:
            a = act[((p["user"] or {}).get("login"), c.date().replace(day=1))]
            a[0] += 1
            a[1] += 1 if p["merged"] else 0
            a[2] += p["additions"] or 0
            a[3] += p["deletions"] or 0
        if p["state"] == "open":
            for login in {u["login"] for u in p["requested_reviewers"] or [] if u and u["login"] is not None}:
                r = rev[login]
                r[0].add(p["id"])
                r[1].add(repo(p["url"]))
                if c and (r[2] is None or c < r[2]):
                    r[2] = c
    got = {(r["author_login"], r["month"]): [r["opened"], r["merged"], r["additions"], r["deletions"]]
           for r in jobs.author_monthly_activity(spark, folder).collect()}
    assert got == dict(act)
    got = {r["reviewer_login"]: (r["open_prs"], r["repos"], r["oldest_created_at"])
           for r in jobs.review_requests_per_reviewer(spark, folder).collect()}
    assert got == {k: (len(v[0]), len(v[1]), v[2]) for k, v in rev.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_issue_reactions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = {}
    for i in brute.latest_issues(folder):
        if i["pull_request"] is None:
            rx = i["reactions"] or {}
            tot = rx.get("total_count") or 0
            w = want.setdefault(repo(i["url"]), [0, 0, 0, 0, None])
            w[0] += 1
            w[1] += tot
            w[2] += rx.get("+1") or 0
            w[3] += rx.get("-1") or 0
            if w[4] is None or (-tot, i["id"]) < w[4]:
                w[4] = (-tot, i["id"])
    got = {r["repo"]: [r["issues"], r["reactions"], r["plus_one"], r["minus_one"], r["top_issue_id"]]
           for r in jobs.issue_reactions_summary(spark, folder).collect()}
    assert got == {k: v[:4] + [v[4][1]] for k, v in want.items()}


def _references(body, source_repo):
    kw = "|".join(CLOSING_KEYWORDS)
    pat = regex.compile(r"(?i:(" + kw + r"):? +)?(?<![\p{L}\p{Nd}_])([A-Za-z0-9_.-]+/[A-Za-z0-9_.-]+)?#([0-9]{1,18})(?![\p{L}\p{Nd}_])")
    for m in pat.finditer(body or ""):
        yield (m.group(2) or source_repo, int(m.group(3)), m.group(1) is not None)


@pytest.mark.parametrize("tables", TABLES)
def test_body_references_and_graph(spark, request, tables):
    folder = request.getfixturevalue(tables)
    prs, issues = brute.all_prs(folder), brute.all_issues(folder)
    lookup = {}
    for i in issues:
        key = (repo(i["url"]), i["number"])
        lookup[key] = min(lookup.get(key, i["id"]), i["id"])
    want = {}
    for kind, rows in (("pull_request", prs), ("issue", issues)):
        for r in rows:
            for tr, num, closing in _references(r["body"], repo(r["url"])):
                k = (kind, r["id"], tr, num)
                prev = want.get(k, (repo(r["url"]), False, lookup.get((tr, num))))
                want[k] = (min(prev[0], repo(r["url"])), prev[1] or closing, prev[2])
    got = {(r["source_kind"], r["source_id"], r["target_repo"], r["target_number"]):
           (r["source_repo"], r["closing"], r["target_issue_id"])
           for r in jobs.body_references(spark, folder).collect()}
    assert got == want
    # Components: union-find over link and reference edges.
    nodes = {("pull_request", p["id"]) for p in prs} | {("issue", i["id"]) for i in issues}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda n: n[1])] = min(ra, rb, key=lambda n: n[1])

    url_to_pr = collections.defaultdict(set)
    for p in prs:
        url_to_pr[p["url"]].add(p["id"])
    for i in issues:
        link = (i["pull_request"] or {}).get("url")
        for pid in url_to_pr.get(link, ()):
            union(("pull_request", pid), ("issue", i["id"]))
    for (kind, sid, _, _), (_, _, target) in want.items():
        if target is not None:
            union((kind, sid), ("issue", target))
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want_comp = {n: (min(m[1] for m in g), len(g)) for g in groups.values() for n in g}
    got_comp = {(r["kind"], r["node_id"]): (r["component"], r["size"])
                for r in jobs.linked_work_components(spark, folder).collect()}
    assert got_comp == want_comp


def test_reference_rank_is_a_distribution(spark, small):
    ranks = jobs.issue_reference_rank(spark, small)
    total, low = ranks.agg(F.sum("rank"), F.min("rank")).first()
    assert math.isclose(total, 1.0, rel_tol=1e-9) and low > 0
    refs = jobs.body_references(spark, small).where("target_issue_id is not null")
    top = ranks.orderBy(F.desc("rank")).first()
    assert top["kind"] == "issue"
    assert refs.where(F.col("target_issue_id") == top["node_id"]).count() > 0


@pytest.mark.parametrize("tables", TABLES)
def test_approximations_within_bounds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    authors = collections.defaultdict(set)
    for row in brute.all_prs(folder) + brute.all_issues(folder):
        login = (row["user"] or {}).get("login")
        authors.setdefault(repo(row["url"]), set())
        if login is not None:
            authors[repo(row["url"])].add(login)
    for r in jobs.approx_distinct_authors(spark, folder).collect():
        exact = len(authors[r["repo"]])
        assert abs(r["authors_estimate"] - exact) <= 0.05 * exact
    vals = collections.defaultdict(list)
    for p in brute.latest_prs(folder):
        c, m = ts(p["created_at"]), ts(p["merged_at"])
        if p["merged"] and c and m:
            vals[repo(p["url"])].append(hours(c, m))
    for r in jobs.approx_time_to_merge_quantiles(spark, folder).collect():
        xs = sorted(vals[r["repo"]])
        assert r["merged_prs"] == len(xs)
        for q, col in ((50, "p50_hours"), (90, "p90_hours"), (99, "p99_hours")):
            lo = xs[max(math.ceil(max(q - 1, 0) / 100 * len(xs)) - 1, 0)]
            hi = xs[max(math.ceil(min(q + 1, 100) / 100 * len(xs)) - 1, 0)]
            assert lo - 1e-9 <= r[col] <= hi + 1e-9
    uses = collections.Counter()
    for p in brute.all_prs(folder):
        for lab in p["labels"] or []:
            if lab and lab["id"] is not None:
                uses[lab["id"]] += 1
    e = sum(uses.values())
    got = {r["label_id"]: r["est_count"] for r in jobs.approx_label_heavy_hitters(spark, folder).collect()}
    assert {k for k, v in uses.items() if v >= 0.01 * e} <= set(got)
    assert all(uses[k] >= 0.005 * e and abs(v - uses[k]) <= 0.001 * e for k, v in got.items())


@pytest.mark.parametrize("tables", TABLES)
def test_quality_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {r["check"]: (r["value"], r["passed"]) for r in jobs.quality_report(spark, folder).collect()}
    prs, issues = brute.all_prs(folder), brute.all_issues(folder)
    assert got["pr_rows"] == (len(prs), True)
    assert got["issue_rows"][0] == len(issues)
    assert got["pr_duplicate_rows"][0] == len(prs) - len({repr(sorted(p.items())) for p in prs})
    assert got["pr_duplicate_ids"][0] == sum(p["id"] is not None for p in prs) - len({p["id"] for p in prs if p["id"] is not None})
    pr_urls = {p["url"] for p in prs}
    unmatched = sum(1 for i in issues if (i["pull_request"] or {}).get("url") is not None
                    and i["pull_request"]["url"] not in pr_urls)
    assert got["issue_link_unmatched"][0] == unmatched
    bad = sum(1 for p in prs if ts(p["created_at"]) is None or ts(p["updated_at"]) is None
              or (p["closed_at"] is not None and ts(p["closed_at"]) is None)
              or (p["merged_at"] is not None and ts(p["merged_at"]) is None))
    assert got["pr_bad_timestamp"] == (bad, bad == 0)
    assert len(got) == 13


@pytest.mark.parametrize("tables", TABLES)
def test_snapshot_far_future_equals_latest(spark, request, tables):
    from hubstar.plans import current
    folder = request.getfixturevalue(tables)
    prs = spark.read.parquet(f"{folder}/pull_requests.parquet")
    snap = current.snapshot_as_of(prs, "2999-01-01T00:00:00Z")
    latest = current.latest_pull_requests(prs).where(F.col("updated_at").isNotNull())
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, latest.collect()))


def test_sample_sizes(spark, small):
    got = jobs.sample_pull_requests(spark, small)
    per = collections.defaultdict(set)
    for p in brute.all_prs(small):
        per[repo(p["url"])].add(p["id"])
    counts = {r["repo"]: r["count"] for r in got.groupBy("repo").count().collect()}
    assert counts == {r: math.ceil(len(ids) / 100) for r, ids in per.items()}


def test_near_duplicates_against_all_pairs(spark, small):
    import unicodedata
    words = {}
    for i in brute.latest_issues(small):
        if i["pull_request"] is None:
            t = unicodedata.normalize("NFKC", i["title"]).lower()
            words[i["id"]] = (repo(i["url"]), frozenset(regex.findall(r"[^\W_]+", t)))
    want = {}
    ids = sorted(words)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if words[a][0] == words[b][0]:
                sa, sb = words[a][1], words[b][1]
                j = 1.0 if not sa and not sb else len(sa & sb) / len(sa | sb)
                if j >= 0.8:
                    want[(a, b)] = j
    got = {(r["issue_a"], r["issue_b"]): r["jaccard"] for r in jobs.near_duplicate_issues(spark, small).collect()}
    assert set(got) <= set(want) and len(got) >= 0.9 * len(want)
    assert all(math.isclose(got[k], want[k]) for k in got)


@pytest.mark.parametrize("tables", TABLES)
def test_repo_health_scorecard(spark, request, tables):
    folder = request.getfixturevalue(tables)
    prs, latest = brute.all_prs(folder), brute.latest_prs(folder)
    as_of = max(t for t in (ts(p["updated_at"]) for p in prs) if t)
    issue_urls = {(i["pull_request"] or {}).get("url") for i in brute.all_issues(folder)}
    ids, linked = collections.defaultdict(set), collections.defaultdict(set)
    for p in prs:
        ids[repo(p["url"])].add(p["id"])
        if p["url"] in issue_urls:
            linked[repo(p["url"])].add(p["id"])
    want = {r: [0, 0, [], len(linked[r]) / len(ids[r]), 0, 0, 0] for r in ids}
    for p in latest:
        w = want[repo(p["url"])]
        w[0] += p["state"] == "open"
        c, m = ts(p["created_at"]), ts(p["merged_at"])
        if p["merged"] and c and m:
            w[2].append(hours(c, m))
        w[5] += not p["labels"]
        w[6] += 1
        u = ts(p["updated_at"])
        w[4] += bool(p["state"] == "open" and u and (as_of - u) > dt.timedelta(days=30))
    for i in brute.latest_issues(folder):
        if i["pull_request"] is None and i["state"] == "open" and repo(i["url"]) in want:
            want[repo(i["url"])][1] += 1
    got = {r["repo"]: r for r in jobs.repo_health_scorecard(spark, folder).collect()}
    assert set(got) == set(want)
    for r, w in want.items():
        g = got[r]
        hs = sorted(w[2])
        med = None if not hs else (hs[len(hs) // 2] if len(hs) % 2 else (hs[len(hs) // 2 - 1] + hs[len(hs) // 2]) / 2)
        assert (g["open_prs"], g["open_issues"], g["stale_open"]) == (w[0], w[1], w[4])
        assert math.isclose(g["link_share"], w[3]) and math.isclose(g["unlabelled_share"], w[5] / w[6])
        assert (g["median_hours_to_merge"] is None and med is None) or math.isclose(g["median_hours_to_merge"], med)
