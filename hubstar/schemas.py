"""Declared input schemas.

Exports are read with these schemas instead of inference: inference costs a
full pass over the input, fails on batches whose optional objects are always
null, and changes the output schema from one batch to the next.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import types as T

# Embedded objects of the tracker's REST model.
USER = (
    "struct<login:string,id:bigint,node_id:string,avatar_url:string,gravatar_id:string,url:string,"
    "html_url:string,followers_url:string,following_url:string,gists_url:string,starred_url:string,"
    "subscriptions_url:string,organizations_url:string,repos_url:string,events_url:string,"
    "received_events_url:string,type:string,site_admin:boolean>"
)
LABEL = "struct<id:bigint,node_id:string,url:string,name:string,color:string,`default`:boolean,description:string>"
MILESTONE = (
    "struct<url:string,html_url:string,labels_url:string,id:bigint,node_id:string,number:bigint,"
    f"title:string,description:string,creator:{USER},open_issues:bigint,closed_issues:bigint,"
    "state:string,created_at:string,updated_at:string,due_on:string,closed_at:string>"
)
TEAM = (
    "struct<id:bigint,node_id:string,url:string,html_url:string,name:string,slug:string,"
    "description:string,privacy:string,permission:string,members_url:string,repositories_url:string,"
    "parent:string>"
)
REPO = (
    f"struct<id:bigint,node_id:string,name:string,full_name:string,private:boolean,owner:{USER},"
    "html_url:string,description:string,fork:boolean,url:string,created_at:string,updated_at:string,"
    "pushed_at:string,language:string,default_branch:string,topics:array<string>,"
    "license:struct<key:string,name:string,spdx_id:string>,visibility:string>"
)
BRANCH = f"struct<label:string,ref:string,sha:string,user:{USER},repo:{REPO}>"
LINKS = (
    "struct<self:struct<href:string>,html:struct<href:string>,issue:struct<href:string>,"
    "comments:struct<href:string>,review_comments:struct<href:string>,review_comment:struct<href:string>,"
    "commits:struct<href:string>,statuses:struct<href:string>>"
)
PR_LINK = "struct<url:string,html_url:string,diff_url:string,patch_url:string,merged_at:string>"
REACTIONS = (
    "struct<url:string,total_count:bigint,`+1`:bigint,`-1`:bigint,laugh:bigint,hooray:bigint,"
    "confused:bigint,heart:bigint,rocket:bigint,eyes:bigint>"
)

# The 48 fields of a pull-request record, in export order.
PULL_REQUEST_FIELDS = [
    ("id", "bigint"), ("url", "string"), ("node_id", "string"), ("html_url", "string"),
    ("diff_url", "string"), ("patch_url", "string"), ("issue_url", "string"), ("number", "bigint"),
    ("state", "string"), ("locked", "boolean"), ("title", "string"), ("user", USER),
    ("body", "string"), ("created_at", "string"), ("updated_at", "string"), ("closed_at", "string"),
    ("merged_at", "string"), ("merge_commit_sha", "string"), ("assignee", USER),
    ("assignees", f"array<{USER}>"), ("requested_reviewers", f"array<{USER}>"),
    ("requested_teams", f"array<{TEAM}>"), ("labels", f"array<{LABEL}>"), ("milestone", MILESTONE),
    ("draft", "boolean"), ("commits_url", "string"), ("review_comments_url", "string"),
    ("review_comment_url", "string"), ("comments_url", "string"), ("statuses_url", "string"),
    ("head", BRANCH), ("base", BRANCH), ("_links", LINKS), ("author_association", "string"),
    ("auto_merge", "string"), ("active_lock_reason", "string"), ("merged", "boolean"),
    ("mergeable", "boolean"), ("rebaseable", "boolean"), ("mergeable_state", "string"),
    ("merged_by", "string"), ("comments", "bigint"), ("review_comments", "bigint"),
    ("maintainer_can_modify", "boolean"), ("commits", "bigint"), ("additions", "bigint"),
    ("deletions", "bigint"), ("changed_files", "bigint"),
]

# The 31 fields of an issue record, in export order.
ISSUE_FIELDS = [
    ("id", "bigint"), ("node_id", "string"), ("url", "string"), ("repository_url", "string"),
    ("labels_url", "string"), ("comments_url", "string"), ("events_url", "string"),
    ("html_url", "string"), ("number", "bigint"), ("title", "string"), ("user", USER),
    ("labels", f"array<{LABEL}>"), ("state", "string"), ("locked", "boolean"), ("assignee", USER),
    ("assignees", f"array<{USER}>"), ("milestone", MILESTONE), ("comments", "bigint"),
    ("created_at", "string"), ("updated_at", "string"), ("closed_at", "string"),
    ("author_association", "string"), ("active_lock_reason", "string"), ("draft", "boolean"),
    ("pull_request", PR_LINK), ("body", "string"), ("closed_by", "string"),
    ("reactions", REACTIONS), ("timeline_url", "string"), ("performed_via_github_app", "string"),
    ("state_reason", "string"),
]

RAW_EXPORT_FIELDS = [
    ("file_path", "string"), ("line_no", "bigint"), ("entity", "string"),
    ("received_at", "timestamp"), ("payload", "string"),
]

EXPORT_MANIFEST_FIELDS = [
    ("delivery_id", "bigint"), ("file_path", "string"), ("entity", "string"),
    ("delivered_at", "timestamp"), ("record_count", "bigint"), ("exporter_version", "string"),
]


def _quote(name: str) -> str:
    return f"`{name}`"


def ddl(fields: list[tuple[str, str]]) -> str:
    """A DDL string for a list of (name, type) pairs."""
    return ", ".join(f"{_quote(n)} {t}" for n, t in fields)


def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """The StructType of a field list; needs an active Spark session to parse the DDL."""
    return T.StructType.fromDDL(ddl(fields))


@lru_cache(maxsize=None)
def pull_request_schema() -> T.StructType:
    return struct_type(PULL_REQUEST_FIELDS)


@lru_cache(maxsize=None)
def issue_schema() -> T.StructType:
    return struct_type(ISSUE_FIELDS)


@lru_cache(maxsize=None)
def raw_export_schema() -> T.StructType:
    return struct_type(RAW_EXPORT_FIELDS)


@lru_cache(maxsize=None)
def export_manifest_schema() -> T.StructType:
    return struct_type(EXPORT_MANIFEST_FIELDS)


def entity_schema(entity: str) -> T.StructType:
    """The record schema of a raw-export entity ('pull_request' or 'issue')."""
    if entity == "pull_request":
        return pull_request_schema()
    if entity == "issue":
        return issue_schema()
    raise ValueError(f"unknown entity {entity!r}")

PULL_REQUEST_COLUMNS = [n for n, _ in PULL_REQUEST_FIELDS]
ISSUE_COLUMNS = [n for n, _ in ISSUE_FIELDS]

# Scalar PR fields copied into the fact table, in the fact's column order.
FACT_PR_FIELDS = [
    "id", "url", "node_id", "html_url", "diff_url", "patch_url", "issue_url", "number", "state",
    "locked", "title", "body", "created_at", "updated_at", "closed_at", "merged_at",
    "merge_commit_sha", "draft", "commits_url", "review_comments_url", "review_comment_url",
    "comments_url", "statuses_url", "author_association", "auto_merge", "active_lock_reason",
    "merged", "mergeable", "rebaseable", "mergeable_state", "merged_by", "comments",
    "review_comments", "maintainer_can_modify", "commits", "additions", "deletions", "changed_files",
]

# Issue fields copied into the fact table; pull_request_url is lifted from pull_request.url.
FACT_ISSUE_FIELDS = [
    "id", "url", "number", "title", "state", "locked", "created_at", "updated_at", "closed_at",
    "active_lock_reason", "draft", "body", "timeline_url", "performed_via_github_app",
    "state_reason",
]

# Dimension columns: the embedded struct's fields in alphabetical order.
LABEL_DIM_COLUMNS = ["color", "default", "description", "id", "name", "node_id", "url"]
MILESTONE_DIM_COLUMNS = [
    "closed_at", "closed_issues", "created_at", "description", "due_on", "html_url", "id",
    "labels_url", "node_id", "number", "open_issues", "state", "title", "updated_at", "url",
]


def type_word(dt: T.DataType) -> str:
    """The short type vocabulary used when comparing declared and observed JSON shapes."""
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "bigint"
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.StructType):
        return "struct"
    if isinstance(dt, T.ArrayType):
        return "array"
    return "string"


def field_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every path of a nested schema: struct fields joined by '.', array elements as '[]'."""
    out: list[tuple[str, str]] = []

    def walk(dt: T.DataType, path: str) -> None:
        out.append((path, type_word(dt)))
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, f"{path}.{f.name}")
        elif isinstance(dt, T.ArrayType):
            walk(dt.elementType, f"{path}[]")

    for f in schema.fields:
        walk(f.dataType, prefix + f.name)
    return out
