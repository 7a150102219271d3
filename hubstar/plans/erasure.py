"""Remove people from the exports on request, so that the records still join.

A listed user's embedded objects keep nothing but an alias, which stands for
the same person everywhere. Their logins, past ones included, are found
wherever a record shows them, and give way to the alias in all texts and links.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubstar.sources.locations import check_location

#: Texts that describe a person as a whole: one that names an erased login goes.
PERSON_TEXTS = ("auto_merge", "merged_by", "closed_by", "performed_via_github_app")

_PAIR = "array<struct<id:bigint,login:string>>"
_IN_NAME = r"[\p{L}\p{Nd}_-]"


def _is_user(kind: T.DataType) -> bool:
    return isinstance(kind, T.StructType) and {"id", "login"} <= set(kind.names)


def _holds_users(kind: T.DataType) -> bool:
    if isinstance(kind, T.ArrayType):
        return _holds_users(kind.elementType)
    return _is_user(kind) or isinstance(kind, T.StructType) and any(_holds_users(f.dataType) for f in kind.fields)


def _users(value: Column, kind: T.DataType) -> Column:
    """(id, login) of every user object in ``value``, at any depth."""
    if isinstance(kind, T.ArrayType):
        found = [F.flatten(F.transform(value, lambda x: _users(x, kind.elementType)))]
    else:
        found = [_users(value.getField(f.name), f.dataType) for f in kind.fields if _holds_users(f.dataType)]
        if _is_user(kind):
            found.append(F.array(F.struct(value.getField("id").alias("id"), value.getField("login").alias("login"))))
    return F.concat(*(F.coalesce(x.cast(_PAIR), F.array().cast(_PAIR)) for x in found))


class Request:
    """The people to erase: their ids, and an alias for each of their logins."""

    def __init__(self, user_ids: Sequence[int], records: Sequence[DataFrame]):
        """Find the logins of ``user_ids`` in ``records``; there are as many as these people have had names."""
        self.place = {user: n for n, user in reversed(list(enumerate(user_ids, 1)))}
        shown = [df.select(F.explode(F.concat(*(
            F.coalesce(_users(F.col(f"`{f.name}`"), f.dataType), F.array().cast(_PAIR))
            for f in df.schema.fields if _holds_users(f.dataType)))).alias("u")).select("u.*") for df in records]
        self.aliases: dict[str, str] = {}
        found = set()
        for users in shown:
            found |= set(map(tuple, users.where(F.col("id").isin(list(self.place)) & (F.col("login") != "")).distinct().collect()))
        for user, login in sorted(found, key=lambda x: self.place[x[0]]):
            self.aliases.setdefault(login.translate(str.maketrans(ascii_uppercase, ascii_lowercase)), self.alias(user))
        escaped = lambda x: re.sub(r"([^\w])", r"\\\1", x)
        names = "|".join(escaped(x) for x in sorted(self.aliases, key=lambda x: (-len(x), x)))
        # Most places in a text fail on the first letter, which is quicker to look at than what stands before it.
        first = "".join(escaped(c) for c in sorted({c for x in self.aliases for c in x[0] + x[0].upper()}))
        self.pattern = F.lit(f"(?=[{first}])(?<!{_IN_NAME})(?i:{names})(?!{_IN_NAME})")

    def alias(self, user: int) -> str:
        return f"ghost-{self.place[user]}"

    def named(self, text: Column) -> Column:
        """Whether ``text`` contains an erased login."""
        return F.regexp_like(text, self.pattern) if self.aliases else F.lit(False)

    def clean_text(self, text: Column) -> Column:
        """``text`` with the alias in place of each erased login."""
        if not self.aliases:
            return text
        alias = F.create_map(*(F.lit(x) for pair in self.aliases.items() for x in pair))
        parts = F.zip_with(
            F.split(text, self.pattern, -1), F.regexp_extract_all(text, self.pattern, F.lit(0)),
            lambda part, login: F.concat(part, F.coalesce(
                F.element_at(alias, F.translate(login, ascii_uppercase, ascii_lowercase)), F.lit(""))))
        return F.when(self.named(text), F.array_join(parts, "")).otherwise(text)

    def clean(self, value: Column, kind: T.DataType) -> Column:
        """``value`` without the erased people, at any depth."""
        if isinstance(kind, T.StringType):
            return self.clean_text(value)
        if isinstance(kind, T.ArrayType):
            return F.transform(value, lambda x: self.clean(x, kind.elementType))
        if not isinstance(kind, T.StructType):
            return value
        whole = F.struct(*(self.clean(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields))
        if _is_user(kind):
            user = value.getField("id")
            alias = F.element_at(F.create_map(*(F.lit(x) for u in self.place for x in (u, self.alias(u)))), user)
            bare = F.struct(*((alias if f.name == "login" else F.lit(None).cast(f.dataType)).alias(f.name) for f in kind.fields))
            whole = F.when(user.isin(list(self.place)), bare).otherwise(whole)
        return F.when(value.isNotNull(), whole)


def erase_from(records: DataFrame, request: Request) -> DataFrame:
    """All ``records`` without the people of ``request``, and ``changed``: whether the record showed one of them."""
    def column(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        if f.name in PERSON_TEXTS and isinstance(f.dataType, T.StringType):
            return F.when(~request.named(value), value)
        return request.clean(value, f.dataType)

    names = [f"`{c}`" for c in records.columns]
    cleaned = records.select(F.struct(*names).alias("_before"), *(column(f).alias(f.name) for f in records.schema.fields))
    return cleaned.select(*names, (~F.col("_before").eqNullSafe(F.struct(*names))).alias("changed"))


def erase_users(prs: DataFrame, issues: DataFrame, root: str, user_ids: Sequence[int]) -> DataFrame:
    """Write all PR and issue records under ``root`` without the people of ``user_ids``; the changed ones.

    The N-th listed person becomes 'ghost-N'. A login that several of them had
    takes the smallest N. Records are written to ``<root>/pull_requests`` and
    ``<root>/issues`` with a column ``changed``; repeated records stay repeated.
    """
    if not user_ids:
        raise ValueError("name at least one user to erase")
    check_location(root)
    request, out = Request(user_ids, [prs, issues]), []
    for entity, records in (("pull_request", prs), ("issue", issues)):
        path = f"{root.rstrip('/')}/{entity}s"
        erase_from(records, request).write.parquet(path)
        out.append(records.sparkSession.read.parquet(path).where("changed").select(
            F.lit(entity).alias("entity"), "id", "url", F.col("user.login").alias("author_login"), "title", "body"))
    return out[0].unionByName(out[1])
