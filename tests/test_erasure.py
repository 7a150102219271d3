"""Erasing people from the exports, against a walk over the records in plain Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hubstar import schemas
from hubstar.plans import erasure
from tests.builders import issue, issues_frame, milestone, pull_request, prs_frame


def walk(value):
    """Every object within a record."""
    if isinstance(value, dict):
        yield value
    for x in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
        yield from walk(x)


def erased(records, listed):
    logins = {}
    for n, user in reversed(list(enumerate(listed, 1))):
        for x in walk(records):
            if "login" in x and x["id"] == user and x["login"]:
                logins[x["login"].lower()] = f"ghost-{n}"
    names = "|".join(map(re.escape, sorted(logins, key=len, reverse=True))) or r"(?!)"
    pattern = re.compile(rf"(?<![\w-])(?:{names})(?![\w-])", re.IGNORECASE)

    def clean(value, name=None):
        if isinstance(value, str):
            if name in erasure.PERSON_TEXTS and pattern.search(value):
                return None
            return pattern.sub(lambda m: logins[m[0].lower()], value)
        if isinstance(value, list):
            return [clean(x) for x in value]
        if isinstance(value, dict):
            if "login" in value and value["id"] in listed:
                return dict.fromkeys(value) | {"login": f"ghost-{listed.index(value['id']) + 1}"}
            return {k: clean(x, k) for k, x in value.items()}
        return value
    return [clean(r) for r in records]


def check(spark, prs, issues, listed, root):
    records = [[r.asDict(recursive=True) for r in df.collect()] for df in (prs, issues)]
    after = erased(records[0] + records[1], listed)
    found = erasure.erase_users(prs, issues, root, listed).collect()
    want = [("pull_request" if i < len(records[0]) else "issue", r["id"], r["url"], r["user"] and r["user"]["login"], r["title"], r["body"])
            for i, (r, old) in enumerate(zip(after, records[0] + records[1], strict=True)) if r != old]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    written = [r.asDict(recursive=True) for t in ("pull_requests", "issues") for r in spark.read.parquet(f"{root}/{t}").drop("changed").collect()]
    assert sorted(map(repr, written)) == sorted(map(repr, after))
    return found


def test_made_records(spark, tmp_path):
    # Invented people. Ann had two names, one of which Bo took over.
    ann, old_ann, bo = ({"login": x, "id": i, "url": f"https://api.example.test/users/{x}"} for x, i in (("ann", 7), ("Ann-B", 7), ("ann-b", 8)))
    robot = {"login": "ann[bot]", "id": 9, "type": "Bot"}
    body = "Ann, @ANN-B and ann[bot]: not joann, ann_b, anné or ann-bc.\nhttps://x.test/ann/r?u=ann"
    prs = prs_frame(spark, [
        pull_request(1, None, user=ann, body=body, merged_by='{"login": "Ann"}', auto_merge="by joann"),
        pull_request(2, None, user=bo, assignees=[old_ann, None, robot], body=None), pull_request(3, None, body="joann"),
        pull_request(3, None, body="joann"), pull_request(4, None, milestone(1, creator="ANN")),
        pull_request(5, None, user=None, head={"repo": {"owner": ann, "topics": ["ann", None]}})])
    issues = issues_frame(spark, [issue(1, user={"login": None, "id": 7}), issue(2, title="ask ann"), issue(2, title="ask ann"), issue(3)])
    rows = check(spark, prs, issues, [9, 7, 8], str(tmp_path / "a"))
    assert [r.body for r in rows if r.entity == "pull_request" and r.id == 1] == [
        "ghost-2, @ghost-2 and ghost-1: not joann, ann_b, anné or ann-bc.\nhttps://x.test/ghost-2/r?u=ghost-2"]
    assert check(spark, prs, issues, [12345], str(tmp_path / "b")) == []
    with pytest.raises(ValueError):
        erasure.erase_users(prs, issues, str(tmp_path / "c"), [])


def test_logins_that_begin_with_a_sign(spark):
    # Invented logins, with characters that mean something in a pattern.
    logins = ["]x", "^y", "-z", "Éa", "&&b", "9"]
    users = spark.createDataFrame([((i, x),) for i, x in enumerate(logins, 1)], "user struct<id:bigint,login:string>")
    request = erasure.Request(range(1, 7), [users])
    texts = users.select(F.concat(F.lit("by "), F.upper("user.login"), F.lit(", not q"), "user.login", F.lit("q")).alias("t"))
    assert [r[0] for r in texts.select(request.clean_text(F.col("t"))).collect()] == [
        f"by ghost-{i}, not q{x}q" for i, x in enumerate(logins, 1)]


def test_exports(spark, odd, tmp_path):
    prs, issues = (spark.read.schema(s).parquet(f"{odd}/{t}.parquet") for t, s in (
        ("pull_requests", schemas.pull_request_schema()), ("issues", schemas.issue_schema())))
    users = [r[0] for r in prs.where("user.id IS NOT NULL").groupBy("user.id").count().orderBy("count", "id").limit(3).collect()]
    assert check(spark, prs, issues, [*users, 503], str(tmp_path / "out"))
