"""Text helpers: issue references in Markdown bodies and title word sets."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keywords that make a reference close its target when they directly precede it.
CLOSING_KEYWORDS = ["close", "closes", "closed", "fix", "fixes", "fixed", "resolve", "resolves", "resolved"]

# A reference is '#' and 1-18 digits, optionally right after 'owner/name'; the
# whole reference may not touch a letter, digit or '_' on either side. The
# optional leading group captures a closing keyword with optional ':' and spaces.
REFERENCE_PATTERN = (
    "(?i:(" + "|".join(CLOSING_KEYWORDS) + "):? +)?"
    r"(?<![\p{L}\p{Nd}_])"
    r"([A-Za-z0-9_.-]+/[A-Za-z0-9_.-]+)?"
    r"#([0-9]{1,18})"
    r"(?![\p{L}\p{Nd}_])"
)

# A long run of name characters that starts no reference, up to its end or to a closing keyword there.
# Taking it as one match keeps the scan in proportion to the text; without it, every place of the run
# would be tried as an owner's name.
_KEYWORD = "(?i:" + "|".join(CLOSING_KEYWORDS) + ")"
_SKIPPED = (r"[A-Za-z0-9_.-]{64,}+(?!/[A-Za-z0-9_.-]++#[0-9]{1,18}(?![\p{L}\p{Nd}_]))" f"(?!(?<={_KEYWORD}):? )"
            rf"|[A-Za-z0-9_.-]{{64,}}?(?={_KEYWORD}:? )")


def issue_references(body: str | Column) -> Column:
    """Array of structs (keyword, repo, number) for each reference in a body, in order.

    ``keyword`` is '' when the reference is not closing and ``repo`` is ''
    when no owner/name was given. The whole text is scanned once by the JVM
    regex engine; each (short) match is then split into its groups.
    """
    body = F.col(body) if isinstance(body, str) else body
    matches = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(f"{REFERENCE_PATTERN}|{_SKIPPED}"), 0)
    matches = F.filter(matches, lambda m: F.contains(m, F.lit("#")))
    anchored = "^" + REFERENCE_PATTERN
    return F.transform(matches, lambda m: F.struct(
        F.regexp_extract(m, anchored, 1).alias("keyword"),
        F.regexp_extract(m, anchored, 2).alias("repo"),
        F.regexp_extract(m, anchored, 3).alias("number"),
    ))


WORD_PATTERN = r"[^\W_]+"


def word_set(title: str | None) -> list[str]:
    """Distinct words of a title after NFKC normalisation and lower-casing, sorted.

    Words are maximal runs of letters or digits.
    """
    if title is None:
        return []
    norm = unicodedata.normalize("NFKC", title).lower()
    return sorted(set(re.findall(WORD_PATTERN, norm)))


def title_words(title: str | Column) -> Column:
    """Vectorised ``word_set`` over Arrow batches of titles.

    The UDF body is a closure, so it is shipped to executors by value and
    does not need this package installed there.
    """
    pattern = re.compile(WORD_PATTERN)

    def words(titles: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return []
            return sorted(set(pattern.findall(unicodedata.normalize("NFKC", t).lower())))
        return titles.map(one)

    udf = F.pandas_udf(words, T.ArrayType(T.StringType()))
    return udf(F.col(title) if isinstance(title, str) else title)
