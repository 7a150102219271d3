"""Corpus operators against brute-force versions, on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hubstar.llm import licenses, mixing, packing, pii, quality, records, repeats, simhash, token_counts, topk
from hubstar.llm.tokens import tokenizer_path

PASSAGE = "this passage of well over fifty bytes stands in several of the invented documents"

#: Invented texts: missing, empty, blank, long, repeated and odd ones.
TEXTS = [None, "", " \n\t ", "word", "a b c d e f " * 40, f"One. {PASSAGE} end", f"Two: {PASSAGE}.", f"Two: {PASSAGE}.",
         "Café  naïve x\n\n  y <|endoftext|>  z", "x" * 5000, "mail a@b.org or +1 (017) 555-7713, 4111 1111 1111 1111",
         "Released under the MIT License.\nbody", "é" * 300, "ip 10.0.0.1 and 999.1.1.1"]
SCHEMA = "doc_id long, text string, lang string, source string, key string, size long"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, t, (None, "en")[i % 2], (None, "s1", "s2")[i % 3], "k", i) for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts(docs, empty):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).collect()}
    assert got == {i: (len((t or "").encode()), len(ids("byte_bpe_50k.json", t))) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1).collect()
    for i, t in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*ids("word_bpe_49k.json", t), 1]
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json"), end_id=1).count() == 0


def test_sequences_are_full_but_the_last():
    lengths = np.random.default_rng(3).integers(1, 5000, 400).tolist()
    sequences = packing.pack(lengths)
    sizes = [sum(n for _, _, n in s) for s in sequences]
    assert sum(sizes) == sum(lengths) and sum(s not in packing.TIERS for s in sizes) <= len(packing.TIERS)


def test_records_round_trip(spark, docs, empty, tmp_path):
    path = str(tmp_path / "records")
    records.write_records(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0, file_bytes=2000)
    index, start = records.write_index(spark, path, str(tmp_path / "index")).orderBy("key").collect(), 0
    for row, text in zip(index, TEXTS, strict=True):
        want = np.array([*ids("byte_bpe_50k.json", text), 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    records.write_records(empty, str(tmp_path / "none"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    assert records.read_records(spark, str(tmp_path / "none")).count() == 0


def test_damaged_record_is_noticed():
    whole = records.frame(7, np.arange(9, dtype="<u2")) + b"\n"
    assert [(k, x.tolist()) for _, _, k, x in records.parse(whole)] == [(7, list(range(9)))]
    with pytest.raises(ValueError):
        list(records.parse(whole[:20] + b"?" + whole[21:]))


def test_mix_meets_targets(docs, empty):
    rows = mixing.fair_queue(docs).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 1
        assert sum(r["size"] for r in own) == own[0]["source_size"]
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows) and len(rows) == len(TEXTS)
    assert mixing.fair_queue(empty).count() == 0 and mixing.mix(docs).columns == docs.columns


def test_mix_sends_every_row_by_itself(spark):
    rows = [(k, f"w{i}\n  b{i}\tc{i}", "s") for i, k in enumerate([None, None, 1, 1, 1, 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sent = [r["text"] for r in mixing.mix(docs, budget=1.5, repeats=2).collect()]
    assert sum(len(t.split()) for t in sent) == 27 and all(1 <= sent.count(t) <= 2 for _, t, _ in rows)
    cut = [r["text"] for r in mixing.mix(docs, budget=0.4, repeats=2).collect()]  # 7.2 of 18 words
    assert sum(len(t.split()) for t in cut) == 7 and all(any(t.startswith(c) for _, t, _ in rows) for c in cut)
    assert len(cut) == 3


def test_clean_rows_stay_beside_rejected_ones_of_their_key(spark):
    good = [" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b")]
    docs = spark.createDataFrame([(1, good[0], "en"), (1, "too short", "en"), (2, good[1], "en"), (2, good[0], "en"), (None, "short", "en")],
                                 "doc_id long, text string, lang string")
    assert sorted(r["text"] for r in quality.drop_low_quality(docs).collect()) == sorted([*good, good[0]])
    assert sorted((r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(docs.where("doc_id > 0")).collect()) == [
        (1, good[0]), (1, "too short"), (2, good[1])]


def test_near_duplicates(docs, empty):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: r["fingerprint"] & (1 << 64) - 1 for i, r in rows.items()}
    groups = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            groups[a] = min(groups[b] for b in rows if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in rows.items()} == groups
    assert groups[7] == 6 and groups[1] == groups[2] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_repeats_match_brute_force(docs, empty):
    data = [(t or "").encode() for t in TEXTS]
    for row in repeats.find_repeats(docs).collect():
        own, gone = data[row["doc_id"]], set()
        for at in range(len(own) - 49):
            if any(own[at:at + 50] in earlier for earlier in data[:row["doc_id"]]):
                gone |= set(range(at, at + 50))
        assert row["n_removed"] == len(gone)
        assert row["kept_sha256"] == hashlib.sha256(bytes(b for i, b in enumerate(own) if i not in gone)).hexdigest()
    assert repeats.find_repeats(empty).count() == 0


def test_personal_data(docs, empty):
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"] if s["base"]]
             for r in pii.find_personal_data(docs).collect()}
    at = lambda i, *parts: [(kind, TEXTS[i].index(p), TEXTS[i].index(p) + len(p)) for kind, p in parts]
    assert found[10] == at(10, ("email", "a@b.org"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111"))
    assert found[13] == at(13, ("ip", "10.0.0.1")) and found[0] == []
    assert pii.find_personal_data(empty).count() == 0
    masked = pii.mask_personal_data(docs).where("doc_id = 10").first()["text"]
    assert masked == "mail [EMAIL] or [PHONE], [CARD]"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The strict rules for personal data in plain Python."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    }
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, check)) in enumerate(rules.items())
             for m in re.finditer(pattern, text) if check(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_follows_the_rules(spark, odd):
    many = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))  # a long log of invented addresses
    given = [r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts = [*TEXTS, *given, many, "é漢 a@b.c@d.e 1.2.3.4.5.6.7.8 4111-1111-1111-1111 +49 (0) 30 1234567."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    spans = F.filter("personal_data", lambda s: s["base"])
    for row in pii.find_personal_data(rows).select("doc_id", spans.alias("spans")).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == base_spans(texts[row["doc_id"]] or "")


def test_quality_counts(docs, empty):
    assert quality.text_counts("a b c\na b c\nx # y") == (9, 9, 1, 1, 6)
    rows = {r["doc_id"]: r for r in quality.score_quality(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[4]["n_repeat_words"] == 240 and rows[4]["base_failed"]
    assert quality.score_quality(empty).count() == 0


def plain_probability(text: str):
    """The probability of an n-gram's last character under the modified Kneser-Ney model of one text, in plain Python."""
    padded = "\n\n\n" + text
    counts = {4: Counter(padded[i:i + 4] for i in range(len(text)))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def cut(order: int, n: int) -> float:
        of = [max(1, list(counts[order].values()).count(i)) for i in (1, 2, 3, 4)]
        i = min(n, 3)
        return min(max(i - (i + 1) * of[0] / (of[0] + 2 * of[1]) * of[i] / of[i - 1], 0.1), 0.9 * i)

    def probability(gram: str) -> float:
        if not gram:
            return 1 / len(counts[1])
        after = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return probability(gram[1:])
        own = after[gram] - cut(len(gram), after[gram]) if gram in after else 0
        left = sum(cut(len(gram), n) for n in after.values())
        return (own + left * probability(gram[1:])) / sum(after.values())
    return probability


def test_model_probabilities_sum_to_one(spark):
    text = "the cat sat on the mat, the cat ran."
    model = quality.kneser_ney(quality.count_ngrams(spark.createDataFrame([(text,)], "text string"))).collect()
    probability = plain_probability(text)
    for context in {r["gram"][:-1] for r in model}:
        assert sum(probability(context + c) for c in set(text)) == pytest.approx(1, abs=1e-4)
    assert {r["gram"]: r["log"] for r in model} == {
        r["gram"]: pytest.approx(np.log(probability(r["gram"])), abs=1e-4) for r in model}
    assert sum(r["n"] for r in model) == len(text)


def test_every_character_counts_as_itself(spark):
    usual, odd = "大雨之后河水上涨 THE RIVER ROSE AFTER RAIN ", "犬兩乙後何氷土張 QXZ JVKWQ ZXQJ VWKXZ JQXV "  # both are made up
    texts = [usual * 3] * 9 + [odd * 3, "", None, "\0a\0\0\0", "".join(map(chr, range(0x4e00, 0x6e00)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("zh"))
    got = {r["doc_id"]: r["log_perplexity"] for r in quality.score_quality(docs).collect()}
    assert got[9] > got[0] + 0.5 and got[10] is None and got[11] is None and len(got) == len(texts)
    for common in (0, 50):  # the rest of the model is joined
        assert {r["doc_id"]: r["log_perplexity"] for r in quality.score_quality(docs, common=common).collect()} == {
            i: x if x is None else pytest.approx(x, abs=1e-9) for i, x in got.items()}


def test_documents_of_random_capitals_go(spark):
    rng = Random(5)
    texts = [" ".join(rng.choices("RIVER RAIN STONE ROSE AFTER LATE NEAR TREE ALSO THERE".split(), k=80)) for _ in range(60)]
    made_up = re.sub("[A-Z]", lambda _: rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), texts[0])  # gibberish in words of usual length
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, made_up])], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs).collect()}
    assert 60 not in kept and len(kept) > 50


def test_ngrams_of_several_texts():
    texts = ["abab", "", "b\0\0", "".join(map(chr, range(0x4e00, 0x6e00)))]
    grams, at = quality.ngrams(texts)
    padded = ["\n\n\n" + t for t in texts]
    assert [str(g).ljust(4, "\0") for g in grams[at]] == [t[i:i + 4] for t in padded for i in range(len(t) - 3)]


def test_licenses(docs):
    found = licenses.find_licenses(docs).collect()
    assert [(r["doc_id"], r["family"]) for r in found] == [(11, "mit")]


#: The usual notices at their usual width, and short ones without the word "licence".
STATED = {
    "mit": """Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "bsd": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:""",
    "cc-by-sa": "This text is available under CC BY-SA 4.0.",
    "gpl ": "Distributed under the GNU GPL v3.",
}


def test_wrapped_and_short_notices(spark):
    rows = [(i, f"Some text stands before it.\n{t}\n\nAnd some after it.") for i, t in enumerate(STATED.values())]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("family != 'unknown'")
    assert sorted((r["doc_id"], r["family"]) for r in found.collect()) == [(i, f.strip()) for i, f in enumerate(STATED)]


#: Licence texts' headings, and families that differ from another by one word.
NAMED = {
    "                                 Apache License\n                           Version 2.0, January 2004": "apache-2.0",
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "gpl",
    "The MIT License (MIT)": "mit",
    "This data set is available under the terms of the Apache 2.0 license.": "apache-2.0",
    "This program is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Licensed under the GNU AGPL v3.": "agpl",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
}


def test_headings_and_close_families(spark):
    rows = [(i, f"An invented text.\n\n{t}\n\nIt goes on.") for i, t in enumerate(NAMED)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("family != 'unknown'")
    assert sorted((r["doc_id"], r["family"]) for r in found.collect()) == list(enumerate(NAMED.values()))
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_notice_fails_the_gate(spark):
    notices = spark.createDataFrame([(n,) for family in licenses.NOTICES.values() for n in family], "notice string")
    assert notices.where(~F.col("notice").rlike(licenses.GATE)).count() == 0


def test_search_is_exact(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=8).astype(float).tolist() for _ in range(300)]
    vectors[7] = vectors[9] = vectors[200]  # ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    got = topk.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    m = np.floor(256 * np.array(vectors))
    want = {(q, n + 1, int(i), int(m[q] @ m[i])) for q in range(0, 300, 50) for n, i in enumerate(
        [i for i in np.lexsort((np.arange(300), -(m @ m[q]))) if i != q][:5])}
    assert {tuple(r) for r in got.collect()} == want


def test_search_with_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 32)
    vectors = np.random.default_rng(6).normal(size=(200, 8)) * np.linspace(3, 1, 200)[:, None]
    keys = [i % 100 for i in range(200)]  # a long and a short vector each, so blocks share their smallest key
    rows = [(k, v.tolist()) for k, v in zip(keys, vectors, strict=True)] * 2
    got = topk.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    m = np.floor(256 * vectors)
    scores = (m @ m.T).reshape(2, 100, 2, 100).max((0, 2))
    want = {(q, n + 1, int(i), int(scores[q, i])) for q in (0, 50) for n, i in enumerate(
        [i for i in np.lexsort((np.arange(100), -scores[q])) if i != q][:5])}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == 10 and set(found) == want
