"""Fingerprints of texts that add up: a homomorphic hash of a text's multiset of paragraphs.

Every paragraph gives a wide vector of numbers, and a text's fingerprint is
the sum of its paragraphs' vectors, each number modulo 2 ** 60. So the order of
paragraphs does not matter, and a paragraph that is added to or removed from a
document is added to or subtracted from its fingerprint, without reading the
rest of the text:

    fingerprint("a\\nb") = combine(fingerprint("a"), fingerprint("b"))

A vector has two parts:

- ``EXACT`` numbers hashed from the whole paragraph. Different sets of
  paragraphs agree in all of them by a chance of about 2 ** -240.
- Tallies for likeness. The paragraph is cut into passages of up to three
  words. Each passage votes for or against each of 120 features by a bit of
  its hash, and the votes are counted, four counters of 15 bits to a number.
  The cosine of two texts' tallies is close to the share of passages that they
  have in common: unrelated texts differ from zero by about 0.09.

All of it is one column expression, so texts are neither shuffled nor leave
the JVM, and rows with equal keys do not matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubstar.llm.batches import text_column

#: Numbers are sums modulo this power of two, which leaves room to add two of them as signed longs.
MODULUS = 1 << 60

#: Numbers that identify the paragraphs.
EXACT = 4

#: Bits of a counter, and counters in a number.
BITS, COUNTERS = 15, 4

#: Up to three words without punctuation between them, never across a line break. Longer runs of characters, such as
#: scripts without spaces have, count as words of twelve characters.
PASSAGE = r"[^\s.,;:!?]{1,12}(?:[^\S\n][^\s.,;:!?]{1,12}){0,2}"


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(MODULUS - 1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(numbers: Column, each: Callable[[Column], Column]) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: _low(total + each(x)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of longs; null for a null text.

    An empty text has one paragraph, which is empty. Texts with the same
    paragraphs, each as often, have equal fingerprints.
    """
    one_each = F.lit(sum(1 << BITS * i for i in range(COUNTERS)))
    paragraphs = F.split(text, "\n", -1)
    exact = [_total(paragraphs, lambda p, i=i: _low(F.xxhash64(F.lit(i), p))) for i in range(EXACT)]

    def tallies(hashes: Column) -> list[Column]:
        return [_total(hashes, lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(one_each)) for i in range(BITS)]

    def counted(hashes: Column) -> Column:
        """The number of passages, and their votes by two hashes, the second hashed from the first."""
        return F.concat(F.array(F.size(hashes).cast("long"), *tallies(hashes)),
                        _let(F.transform(hashes, lambda h: F.xxhash64(h)), lambda again: F.array(*tallies(again))))

    passages = F.transform(F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0)), lambda p: F.xxhash64(p))
    return F.when(text.isNotNull(), F.concat(F.array(*exact), _let(passages, counted)))


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: _low(x + y))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint that is left of ``a`` without the paragraphs of ``b``, all of which ``a`` has."""
    return F.zip_with(a, b, lambda x, y: _low(x - y))


def _votes(print_: Column) -> Column:
    """For each feature, the passages for it less those against it."""
    size = 1 << BITS
    counters = lambda x: F.array(*(F.shiftrightunsigned(x, BITS * i).bitwiseAND(F.lit(size - 1)) for i in range(COUNTERS)))
    counts = F.flatten(F.transform(F.slice(print_, EXACT + 2, 2 * BITS), counters))
    passages = F.element_at(print_, EXACT + 1) % size
    # Counts are known modulo ``size``, so the difference is the one nearest to zero.
    return F.transform(counts, lambda c: (F.pmod(c * 2 - passages + size // 2, F.lit(size)) - size // 2).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1; 1 if their fingerprints are equal."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    cosine = _let(F.struct(_votes(a).alias("a"), _votes(b).alias("b")), lambda v: dot(v["a"], v["b"]) / F.greatest(
        F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"])), F.lit(1.0)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, 15 for each number."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.lpad(F.hex(x), 15, "0"))), "")


def fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``texts`` maps the new names to the texts' names.

    A null text counts as an empty one. Columns of the new names are replaced.
    """
    return docs.withColumns({name: fingerprint(text_column(docs, text)) for name, text in texts.items()})
