"""Find and mask personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with checks (``BASE``) find what is personal data beyond doubt;
those spans always count. Around them the job learns to accept weaker
candidates, such as addresses spelled "name (at) host (dot) org", phone numbers
without a country code, or card numbers with a mistyped digit, without labelled
data:

1. Labelers vote on every candidate: its shape, a checksum or range, a list of
   known beginnings and endings, the words around it, and its boundaries. A
   labeler may abstain.
2. Expectation-maximisation estimates how reliable each labeler is for each
   kind, and from that how likely each combination of votes is personal data.
   Spark counts the combinations; there are a few hundred, whatever the corpus.
3. A logistic regression trained on these probabilities is the final span
   classifier. It shares what it learns across kinds and smooths over
   combinations that are rare.

Everything that touches texts is a DataFrame expression within one row, so
documents are never shuffled and keys need not be unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubstar.llm.batches import text_column

_LOCAL = r"[A-Za-z0-9._%+-]"
_OPEN, _CLOSE = r"\x20?[\[({<]\x20?", r"\x20?[\])}>]\x20?"


@dataclass(frozen=True)
class Kind:
    """How to find candidates of one kind, and what speaks for them. Patterns are Java's.

    Candidate patterns take each run of their characters once (possessive
    quantifiers, and no start inside a run), so time stays in proportion to the
    text; the matches are those of the plain pattern.
    """

    strict: str             # leftmost, non-overlapping; with ``check`` these are the base spans
    loose: str              # further candidates
    digits: tuple[int, int]  # digits that a base span may have
    shape: str              # the usual way to write it
    known: str              # beginnings and endings that are in use
    cue: str                # words near it that speak for it
    against: str            # words near it that speak against it


KINDS = {
    "email": Kind(
        strict=rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        loose=rf"(?<!{_LOCAL}){_LOCAL}++{_OPEN}at{_CLOSE}[A-Za-z0-9-]++(?:{_OPEN}dot{_CLOSE}[A-Za-z0-9-]++)++",
        digits=(0, 1 << 30), shape=r"^[A-Za-z0-9][^@]*[^@]{2}$|^[^@]+@[^@]+\.[A-Za-z]{2,}$",
        known=r"(?i)(com|org|net|edu|gov|info|test|de|fr|es|it|nl|eu|uk|us|ch|at|io)$",
        cue=r"(?i)mail|contact|write|reach|correo|courriel|kontakt", against=r"(?i)git|ssh|scp|clone"),
    "ip": Kind(
        strict=r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        loose=r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
        digits=(0, 1 << 30), shape=r"^[1-9][0-9]{0,2}(\.[0-9]{1,3}){3}$|^[0-9a-f:]+$|^[0-9A-F:]+$",
        known=r"^(?!0\.|127\.|255\.|1\.[0-9]\.[0-9]\.[0-9]$)",
        cue=r"(?i)\b(ip|host|server|address|adresse|login|client)\b", against=r"(?i)version|release|section|§"),
    "card": Kind(
        strict=r"[0-9](?:[\x20-]?[0-9])++", loose="", digits=(14, 19),
        shape=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$|^3[0-9]{3}([ -]?)[0-9]{6}\2[0-9]{5}$",
        known=r"^(4|5[1-5]|2[2-7]|3[47]|6(011|5))",
        cue=r"(?i)card|visa|master|amex|credit|debit|karte|tarjeta|carte", against=r"(?i)isbn|order|token|hash|id\b|serial"),
    "phone": Kind(
        strict=r"\+[0-9][\x20().0-9-]+[0-9]",
        loose=r"(?<![0-9+.(-])(?<![0-9+][\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        digits=(10, 15), shape=r"^\+?[0-9]{0,3}[ .-]?\(?[0-9]{2,4}\)?([ .-]?[0-9]{2,4}){2,4}$",
        known=r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        cue=r"(?i)phone|call|tel|fax|mobile|móvil|handy|ruf", against=r"(?i)isbn|version|order|score|id\b"),
}

#: Labelers, in the order of their votes.
LABELERS = ("shape", "check", "known", "context", "boundary")

#: Characters on either side of a candidate that the context labeler reads.
CONTEXT = 40

def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn checksum; for up to 19 digits."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = F.aggregate(places, F.lit(0), lambda a, i: a + F.when(
        (F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.substring(digits, i, F.lit(1)).cast("int") + 1)))
    return value % 10 == 0


def _check(kind: str, match: Column) -> Column:
    """The check that a match of the strict pattern must pass to be a base span."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")
    digits, (least, most) = _digits(match), KINDS[kind].digits
    fits = F.length(digits).between(least, most)
    return F.when(fits, _luhn(digits)).otherwise(False) if kind == "card" else fits


def _gate(kind: str, text: Column, loose: bool) -> Column:
    """A cheap test that every text with a match passes."""
    if loose:
        return text.rlike({"email": r"[\[({<]\x20?at\x20?[\])}>]", "ip": r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:",
                           "phone": r"[0-9]{3}[\x20.-][0-9]{4}"}[kind])
    return {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
            "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][\x20-]?[0-9]")}[kind]


def _running(numbers: Column, both: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``both``, such as sums, in n log n steps: each round doubles how far back they reach."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    back = lambda k: F.call_function("shiftleft", F.lit(1), k)
    return F.aggregate(rounds, numbers, lambda a, k: F.transform(a, lambda x, i: F.when(
        i >= back(k), both(x, F.get(a, i - back(k)))).otherwise(x)))


def _places(found: str, gaps: str) -> Column:
    """Matches with their positions in code points, from the matches and the texts between them."""
    lengths = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: F.length(m) + F.length(gap))
    following = F.slice(gaps, 2, F.size(found))
    rows = F.arrays_zip(F.col(found).alias("match"), F.col(gaps).alias("gap"), following.alias("next"),
                        _running(lengths, lambda x, y: x + y).alias("end"))
    return F.transform(F.slice(rows, 1, F.size(found)), lambda r: F.struct(
        (r["end"] - F.length(r["match"])).alias("start"), r["end"].alias("end"), r["match"].alias("match"),
        F.right(r["gap"], F.lit(CONTEXT)).alias("before"), F.left(r["next"], F.lit(CONTEXT)).alias("after")))


def _votes(kind: str, strict: bool, x: Column) -> Column:
    """The labelers' votes as one number, a digit to base 3 for each: 0 against, 1 for, 2 no opinion."""
    k = KINDS[kind]
    around = F.concat(x["before"], F.lit(" "), x["after"])
    match = x["match"]
    vote = {
        "shape": match.rlike(k.shape).cast("int"),
        "check": _check(kind, match).cast("int") if strict else F.lit(2),
        "known": match.rlike(k.known).cast("int"),
        "context": F.when(around.rlike(k.cue), 1).when(around.rlike(k.against), 0).otherwise(2),
        "boundary": (~x["before"].rlike(r"[\p{L}\p{N}_=/\"']$") & ~x["after"].rlike(r"^[\p{L}\p{N}_=/\"']")).cast("int"),
    }
    return sum((vote[name] * F.lit(3 ** i) for i, name in enumerate(LABELERS)), F.lit(0)).cast("int")


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with _spans: every candidate as (kind, start, end, base, votes), by kind and start.

    kind is the place in ``KINDS``; start and end count code points.
    """
    whole = text_column(docs, text)
    searches = [(n, strict) for n, k in KINDS.items() for strict in (True, False) if strict or k.loose]
    columns = {}
    for i, (name, strict) in enumerate(searches):
        pattern = KINDS[name].strict if strict else KINDS[name].loose
        columns[f"_found{i}"] = F.when(_gate(name, whole, not strict),
                                       F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))).otherwise(
            F.array().cast("array<string>"))
    found = docs.withColumns(columns).withColumns({
        f"_gaps{i}": F.when(F.size(f"_found{i}") > 0, F.split(whole, KINDS[n].strict if strict else KINDS[n].loose, -1)).otherwise(
            F.array().cast("array<string>"))
        for i, (n, strict) in enumerate(searches)})
    placed = found.withColumns({f"_at{i}": _places(f"_found{i}", f"_gaps{i}") for i in range(len(searches))})

    def judged(i: int, name: str, strict: bool) -> Column:
        spans = F.col(f"_at{i}")
        if KINDS[name].digits[0]:
            least, most = KINDS[name].digits
            spans = F.filter(spans, lambda x: F.length(_digits(x["match"])).between(least, most))
        return F.transform(spans, lambda x: F.struct(
            F.lit(list(KINDS).index(name)).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            (_check(name, x["match"]) if strict else F.lit(False)).alias("base"),
            _votes(name, strict, x).alias("votes")))

    spans = F.concat(*(judged(i, n, strict) for i, (n, strict) in enumerate(searches)))
    return placed.withColumn("_spans", spans).drop(*(f"_{c}{i}" for c in ("found", "gaps", "at")
                                                     for i in range(len(searches))))


def _digits3(votes: int) -> list[int]:
    return [votes // 3 ** i % 3 for i in range(len(LABELERS))]


def label_model(counts: dict[tuple[int, int], int], rounds: int = 50) -> dict[tuple[int, int], float]:
    """The probability that each (kind, votes) is personal data, by expectation-maximisation.

    Labelers are taken to err independently given the truth. They start out
    as right four times in five, and that belief counts like ten candidates,
    which keeps the two classes from trading places and rare kinds sane.
    """
    right = {(k, j, c): 0.8 for k in range(len(KINDS)) for j in range(len(LABELERS)) for c in (0, 1)}
    share = dict.fromkeys(range(len(KINDS)), 0.5)
    believed: dict[tuple[int, int], float] = {}
    for _ in range(rounds):
        for k, votes in counts:
            yes, no = share[k], 1 - share[k]
            for j, v in enumerate(_digits3(votes)):
                if v < 2:
                    yes *= right[k, j, 1] if v == 1 else 1 - right[k, j, 1]
                    no *= right[k, j, 0] if v == 0 else 1 - right[k, j, 0]
            believed[k, votes] = yes / (yes + no)
        for k in share:
            own = [(v, n, believed[k, v]) for (kind, v), n in counts.items() if kind == k]
            share[k] = (5 + sum(n * p for _, n, p in own)) / (10 + sum(n for _, n, _ in own))
            for j in range(len(LABELERS)):
                for c in (0, 1):
                    cast = [(_digits3(v)[j], n * (p if c else 1 - p)) for v, n, p in own if _digits3(v)[j] < 2]
                    right[k, j, c] = (8 + sum(w for v, w in cast if v == c)) / (10 + sum(w for _, w in cast))
    return believed


def _features(kind: int, votes: int) -> list[float]:
    """One-hot kind, and each labeler's vote as +1, -1 or 0, over all kinds and within the kind."""
    signs = [(-1.0, 1.0, 0.0)[v] for v in _digits3(votes)]
    own = [s if k == kind else 0.0 for k in range(len(KINDS)) for s in signs]
    return [float(k == kind) for k in range(len(KINDS))] + signs + own


def train_span_classifier(candidates: DataFrame) -> list[int]:
    """The (kind, votes) combinations that the final classifier accepts, each as kind * 3^labelers + votes."""
    # The outer form, because for the inner one Spark would search each text once more to skip those without spans.
    spans = candidates.select(F.explode_outer("_spans").alias("s")).groupBy("s.kind", "s.votes").count()
    counts = {(r["kind"], r["votes"]): r["count"] for r in spans.collect()  # at most kinds * 3^labelers rows
              if r["kind"] is not None}
    if not counts:
        return []
    believed = label_model(counts)
    rows = [(Vectors.dense(_features(k, v)), float(label), n * (p if label else 1 - p))
            for (k, v), n in counts.items() for p in [min(max(believed[k, v], 1e-6), 1 - 1e-6)] for label in (0, 1)]
    table = candidates.sparkSession.createDataFrame(rows, ["features", "label", "weight"])
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(table.coalesce(1))
    score = lambda k, v: float(model.coefficients.dot(Vectors.dense(_features(k, v)))) + model.intercept
    return [k * 3 ** len(LABELERS) + v for k, v in counts if score(k, v) > 0]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal_data: an array of (kind, start, end, base), by start and then in the order of ``KINDS``.

    start and end are places in code points, end exclusive. Base spans are all
    there; others are those that the classifier accepts and that overlap none
    of them. A null text has none. Rows may repeat; an empty table is fine.
    """
    found = with_candidates(docs, text)
    accepted = F.array(*map(F.lit, train_span_classifier(found) or [-1]))
    base = F.filter("_spans", lambda s: s["base"])
    more = F.filter("_spans", lambda s: ~s["base"] & F.array_contains(
        accepted, s["kind"] * 3 ** len(LABELERS) + s["votes"]) & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(F.concat(base, more), lambda s: F.struct(s["start"], s["kind"], s["end"], s["base"])))
    return found.withColumn("personal_data", F.transform(ordered, lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["base"].alias("base")))).drop("_spans")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as [EMAIL]; null texts stay null."""
    found = find_personal_data(docs, text)
    masked = F.expr(f"""
        aggregate(personal_data, named_struct('at', 0, 'out', cast(array() as array<string>)),
                  (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'out', a.out),
                               named_struct('at', s.end, 'out', concat(a.out, array(
                                   substring(`{text}`, a.at + 1, s.start - a.at), '[' || upper(s.kind) || ']')))),
                  a -> array_join(a.out, '') || substring(`{text}`, a.at + 1))""")
    return found.withColumn(text, F.when(F.size("personal_data") > 0, masked).otherwise(F.col(text))).select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: base spans per kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal_data", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    count = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    return found.select("doc_id", *(count(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined("personal_data").alias("spans"))
