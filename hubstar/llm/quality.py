"""Quality rules: simple counts with fixed limits, and perplexity under an n-gram model of the corpus.

The model is a modified Kneser-Ney model of n-grams of four characters (Chen and
Goodman 1998), counted over all texts of the table. Every character stands for
itself, in any script, so the model grows with the corpus: its probabilities are
joined and grouped by Spark. Tasks get the commonest n-grams, which make up
nearly all of most texts, and score them on the spot. The others are joined with
the model, so every n-gram counts with its own probability.

Each language has its own band of perplexity around its median. Documents above
it are unlike the language's other texts, documents below it repeat themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import slices, text_column
from hubstar.session import materialize, numbered

ORDER = 4

#: The most n-grams that are sent to all tasks; texts meet the others in a join.
COMMON = 1_000_000

#: Bytes of text whose n-grams are found at once: less than usual, as every character takes several numbers meanwhile.
SLICE = 1 << 20

#: The largest range of numbers that is ranked with a table rather than by sorting.
TABLE = 1 << 24

#: Signs that are counted, and that mark up or pad text rather than punctuate it.
SIGNS = "#*$%&|<>"

#: Half the width of a band, in standard deviations of the language's log perplexity, which count as ``LEAST`` at least.
WIDTH, LEAST = 5.0, 0.02


def _places(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them. All are below ``size``."""
    if size > TABLE:
        distinct, places = np.unique(values, return_inverse=True)
        return distinct, places.astype(np.int32)
    table = np.zeros(size, np.int32)
    table[values] = 1
    distinct = np.flatnonzero(table)
    table[distinct] = np.arange(len(distinct))
    return distinct, table[values]


def _pairs(at: np.ndarray, gap: int, size: int) -> np.ndarray:
    """One number for each place, below ``size``, and the place ``gap`` after it."""
    out = at[:-gap].astype(np.int32 if size ** 2 <= TABLE else np.int64)
    out *= size
    out += at[gap:]
    return out


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the texts, and for each character the place of the n-gram that it ends.

    A text begins as if after line feeds.
    """
    lead = "\n" * (ORDER - 1)
    codes = np.frombuffer("".join(lead + t for t in texts).encode("utf-32-le", "replace"), np.uint32)
    within = np.ones(len(codes) - len(lead), bool)
    ends = np.cumsum([len(t) + len(lead) for t in texts])[:-1]
    for i in range(1, ORDER):
        within[ends - i] = False
    # Characters, pairs and pairs of pairs are numbered in turn, so that the numbers stay small.
    chars, at = _places(codes, 0x110000)
    pairs, at = _places(_pairs(at, 1, len(chars)), len(chars) ** 2)
    found, at = _places(_pairs(at, 2, len(pairs))[within], len(pairs) ** 2)
    halves = pairs[np.stack(np.divmod(found, len(pairs)), 1)]
    points = chars[np.stack(np.divmod(halves, len(chars)), 2)].reshape(-1, ORDER)
    return points.astype("<u4").view(f"<U{ORDER}").ravel(), at


def _strings(grams: np.ndarray) -> pa.Array:
    """The n-grams as Arrow strings of full length, also where they end in null characters."""
    joined = grams.tobytes().decode("utf-32-le")
    return pa.array([joined[i:i + ORDER] for i in range(0, len(joined), ORDER)], pa.string())


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """(gram, n) over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            grams, at = ngrams(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([_strings(grams), pa.array(np.bincount(at, minlength=len(grams)))], ["gram", "n"])

    return docs.select(text_column(docs, text).alias("text")).mapInArrow(run, "gram string, n long").groupBy(
        "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(gram, n, log): the natural log of the probability of each n-gram's last character after the others.

    Lower orders count after how many characters an n-gram occurs. Each order takes
    three discounts, for counts of one, two and more, from its own counts.
    """
    orders = [counts.select("gram", "n")]
    for order in range(ORDER - 1, 0, -1):
        orders.insert(0, orders[0].groupBy(F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n")))
    few = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]
    totals = [x.agg(F.count("*").alias("all"), *few).first() for x in orders]
    lower = None
    for order, (grams, (size, *of)) in enumerate(zip(orders, totals, strict=True), 1):
        of = [max(1, x) for x in of]
        y = of[0] / (of[0] + 2 * of[1])
        cut = np.clip([i - (i + 1) * y * of[i] / of[i - 1] for i in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7]).tolist()
        taken = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        context = Window.partitionBy(F.substring("gram", 1, order - 1))
        grams = grams.select("gram", "n", (F.col("n") - taken).alias("own"), F.sum("n").over(context).alias("total"),
                             F.sum(taken).over(context).alias("left"), F.substring("gram", 2, order - 1).alias("shorter"))
        if lower is None:
            grams = grams.withColumn("p", F.lit(1 / max(1, size)))
        else:
            grams = grams.join(lower.select(F.col("gram").alias("shorter"), "p"), "shorter")
        lower = grams.select("gram", "n", ((F.col("own") + F.col("left") * F.col("p")) / F.col("total")).alias("p"))
    return lower.select("gram", "n", F.log("p").cast("float").alias("log"))


def common_ngrams(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams above some count, ``most`` at most, in order, with their logs."""
    least, held = 64, 0
    sizes = model.groupBy(F.length(F.bin("n")).alias("bits")).count()  # one row for each power of two
    for bits, size in sorted(sizes.collect(), reverse=True):
        held += size
        if held > most:
            break
        least = bits
    found = model.where(F.length(F.bin("n")) >= least).select("gram", "log").toArrow()
    grams = np.frombuffer("".join(found.column("gram").to_pylist()).encode("utf-32-le"), f"<U{ORDER}")
    place = np.argsort(grams)
    return grams[place], found.column("log").to_numpy()[place]


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text.

    Words are parted by ASCII white space. word_chars counts the characters in
    words, n_symbols those of ``SIGNS``, n_dup_lines the lines with a word that
    equal an earlier line, and n_repeat_words the words in three-word windows
    that the text has twice or more.
    """
    words = text.encode("utf-8", "replace").split()  # on bytes, it splits at ASCII white space alone
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), len(text) - spaces, sum(map(text.count, SIGNS)), len(lines) - len(set(lines)), repeated


def score_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", common: int = COMMON) -> DataFrame:
    """For every row of ``docs``: key, the counts of ``text_counts``, base_failed, log_perplexity, its band, and kept.

    base_failed: fewer than 50 words, or over half of them in repeated windows.
    log_perplexity is the mean over the text's characters, null if there are
    none. kept: the row passes the base rules and lies in its language's band;
    the bounds belong to the band. A null text counts as an empty one, a null
    language as one of its own. Keys may repeat. An empty table gives no rows.
    ``common`` bounds what tasks hold of the model and does not change the result.
    """
    model = materialize(kneser_ney(materialize(count_ngrams(docs, text), "character-ngrams")), "character-model")
    known = docs.sparkSession.sparkContext.broadcast(common_ngrams(model, common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_logs = known.value
        for batch in slices(batches, most=SLICE):
            texts = batch.column("text").to_pylist()
            facts = zip(*map(text_counts, texts), strict=True)
            grams, at = ngrams(texts)
            logs = np.full(len(grams), np.nan)
            if len(held):
                place = np.minimum(np.searchsorted(held, grams), len(held) - 1)
                logs = np.where(held[place] == grams, held_logs[place], np.nan)
            sizes, sums, rare = [len(t) for t in texts], [], []
            for own in np.split(at, np.cumsum(sizes)[:-1]):
                found = logs[own]
                sums.append(np.nansum(found, dtype=np.float64))
                rare.append(own[np.isnan(found)])
            others, which = _places(np.concatenate(rare), len(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("lang"), *(pa.array(f, pa.int64()) for f in facts), pa.array(sizes, pa.int64()),
                 pa.array(sums, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()),
                                          _strings(grams[others]).take(pa.array(which)))], names)

    names = ["key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "size", "common", "rare"]
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[lang].cast("string"), F.lit("")).alias("lang"),
                       text_column(docs, text).alias("text"))
    scored = rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, lang string, n_words long, word_chars long, n_symbols long, "
                                  "n_dup_lines long, n_repeat_words long, size long, common double, rare array<string>")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = numbered(scored.withColumn("base_failed", failed), "row")
    others = scored.select("row", F.explode("rare").alias("gram")).join(model, "gram").groupBy("row").agg(F.sum("log").alias("others"))
    mean = -(F.col("common") + F.coalesce("others", F.lit(0.0))) / F.nullif("size", F.lit(0))
    scored = scored.drop("rare").join(others, "row", "left").withColumn("log_perplexity", mean)
    # The outer fifths are left out of the estimate: junk lies there.
    cut = F.percentile_approx("log_perplexity", F.array(F.lit(0.2), F.lit(0.5), F.lit(0.8)), F.lit(10_000))
    bands = scored.where("NOT base_failed").groupBy("lang").agg(cut.alias("q"))
    sigma = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.683, F.lit(LEAST))
    bands = bands.select("lang", (F.col("q")[1] - WIDTH * sigma).alias("lower"), (F.col("q")[1] + WIDTH * sigma).alias("upper"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))
    return scored.join(bands, "lang", "left").select(
        F.col("key").alias(key), *names[2:7], "base_failed", kept.alias("kept"), "log_perplexity", "lower", "upper")


def drop_low_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the rows that ``score_quality`` rejects.

    The verdict follows from a row's text and language alone, so rows are
    found again by an MD5 of both, whatever their keys.
    """
    content = F.unhex(F.md5(F.concat(F.coalesce(F.col(lang).cast("string"), F.lit("")), F.lit("\0"),
                                     text_column(docs, text)).cast("binary")))
    rows = docs.withColumn("_content", content)
    rejected = score_quality(rows, "_content", text, lang).where("NOT kept").select("_content").distinct()
    return rows.join(rejected, "_content", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
