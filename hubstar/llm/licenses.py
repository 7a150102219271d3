"""Identify the licences that documents state, paragraph by paragraph.

A logistic regression over word n-grams names the licence family of each
paragraph that speaks of licensing. It learns from ``NOTICES``, the usual
notices of each family, in many shortened and embedded variants, and from a
bounded sample of the corpus's other paragraphs for the class "unknown". How
sure it must be is set on held-out paragraphs, so that at most ``FALSE`` of those
without a known licence pass. A prediction counts only if the paragraph also
contains most of one of that family's notices.

A paragraph is a line, or lines that a sentence runs through: notices are often
wrapped, and stand in comments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubstar.llm.batches import text_column
from hubstar.session import materialize

#: Notices by which works usually state their licence.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
        "Available under the terms of the Apache 2.0 license.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "The MIT License (MIT)",
        "Available under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU LGPL v2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "This work is released into the public domain.",
        "Licensed under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}

#: Sentences about licences that grant none of the above.
OTHERS = [
    "All rights reserved.", "See the license page for details.", "Copyright by the authors.",
    "Licensed under a commercial agreement with the publisher.", "He lost his driving licence last year.",
    "The license fee is due in March.", "No permission is given to copy this text.", "Ask the owner for a license.",
    "This product is released under a proprietary license.", "The warranty is void if the seal is broken.",
]

FAMILIES = [*NOTICES, "unknown"]

#: Words that speak of licensing, whether or not a known licence is stated.
TERMS = r"(?i)licen[sc]|copyright|permission|permitted|redistribut|public\P{L}+domain|warrant"

#: Names of the families, which can state a licence without any of ``TERMS``. "mit" and "by" are also common words.
NAMES = (r"(?i:apache|mozilla|creative\P{L}+commons|free\P{L}+software|public\P{L}+domain)"
         r"|(?<!\p{L})(?:MIT|(?i:gnu|[al]?gpl|bsd|mpl|cc0|cc\P{L}+by))(?!\p{L})")

#: A paragraph without any of these has no notice.
GATE = f"{NAMES}|{TERMS}"

#: Signs that begin or end the lines of comments, and the end of a line that ends a sentence.
COMMENT, ENDS = r"^\s*(?:(?:[#*;%>|]+|//+|/\*+|--+|<!--|\(\*)\s*)+|\s*(?:\*+/|-->|\*\))?\s*$", r"[.!?:。！？][\p{Pe}\p{Pf}\"']*$"

#: Most paragraphs of the corpus to learn "unknown" from; variants of each notice; share of false licences allowed.
SAMPLE, VARIANTS, FALSE = 2000, 60, 0.01

#: Share of a notice's word pairs that a paragraph must contain.
CONFIRM = 0.6


def _words(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` with _pairs and _ngrams, the runs of one to three words; time grows with their length alone."""
    worded = paragraphs.withColumn("_words", _words(F.col("_paragraph")))
    for n, column in ((2, "_pairs"), (3, "_triples")):
        worded = NGram(n=n, inputCol="_words", outputCol=column).transform(worded)
    return worded.withColumn("_ngrams", F.concat("_words", "_pairs", "_triples")).drop("_words", "_triples")


def _paragraphs(docs: DataFrame, text: str, stated: bool) -> DataFrame:
    """Lines that pass ``GATE`` or do not, as _paragraph beside the columns of ``docs`` but its text.

    With ``stated`` also the runs of lines that one sentence or more run
    through. _run numbers them, and _lines is the number of lines: 1 for a line.
    """
    whole = text_column(docs, text)
    if not stated:
        lines = docs.withColumn("_paragraph", F.explode(F.split(whole, "\n"))).drop(text)
        return lines.where(~F.col("_paragraph").rlike(GATE) & F.col("_paragraph").rlike(r"\p{L}"))
    lines = F.transform(F.split(whole, r"\r?\n"), lambda x: F.regexp_replace(x, COMMENT, ""))
    # A line feed stays within a run; a form feed parts runs: after the end of a sentence, and at blank lines.
    marked = F.array_join(F.transform(lines, lambda x: F.when(x == "", "\f").when(
        x.rlike(ENDS), F.concat(F.translate(x, "\f", " "), F.lit("\f"))).otherwise(F.translate(x, "\f", " "))), "\n")
    runs = docs.where(whole.rlike(GATE)).withColumn("_text", F.explode(F.split(marked, "\f"))).drop(text)
    runs = runs.withColumn("_text", F.regexp_replace("_text", r"^\n+|\n+$", ""))
    runs = runs.where(F.translate("_text", "\n", " ").rlike(GATE)).withColumn("_run", F.monotonically_increasing_id())
    parts = F.split("_text", "\n")
    joined = F.struct(F.size(parts).alias("_lines"), F.translate("_text", "\n", " ").alias("_paragraph"))
    single = F.transform(F.filter(parts, lambda x: x.rlike(GATE)), lambda x: F.struct(F.lit(1).alias("_lines"), x.alias("_paragraph")))
    units = F.when(F.size(parts) > 1, F.concat(F.array(joined), single)).otherwise(F.array(joined))
    return runs.withColumn("_unit", F.explode(units)).select("*", "_unit.*").drop("_unit", "_text")


def training_paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(_paragraph, label, held_out): variants of the notices, and other paragraphs.

    A variant leaves out up to a tenth of a notice's words and may stand behind
    words of another sentence.
    """
    spark = docs.sparkSession
    known = [(n, float(i)) for i, name in enumerate(NOTICES) for n in NOTICES[name]]
    known += [(n, float(len(NOTICES))) for n in OTHERS]
    base = spark.createDataFrame(known, "notice string, label double").coalesce(1)
    leads = F.array(*map(F.lit, ["", "", "This text is", "Note:", "The project and its documentation are", "Copyright 2020 the authors."]))
    turn = base.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
    dropped = F.array_join(F.filter(F.split("notice", " "), lambda w, i: (F.col("turn") == 0) | (
        F.pmod(F.xxhash64(w, i, "turn"), F.lit(12)) > 0)), " ")
    variants = turn.select(F.concat_ws(" ", F.element_at(leads, F.col("turn") % 6 + 1), dropped).alias("_paragraph"), "label")
    # Some documents are chosen by a hash of their text, then paragraphs of theirs, so reruns learn from the same ones.
    scale = 1 << 40
    chosen = F.pmod(F.xxhash64(text_column(docs, text)), F.lit(scale)) <= F.lit(scale * SAMPLE // max(docs.count(), SAMPLE))
    others = _paragraphs(docs.where(chosen).select(text), text, stated=False).select("_paragraph").distinct().orderBy(
        F.xxhash64("_paragraph"), "_paragraph").limit(SAMPLE).withColumn("label", F.lit(float(len(NOTICES))))
    return variants.unionByName(others).withColumn("held_out", F.pmod(F.xxhash64("_paragraph"), F.lit(4)) == 0)


def train(docs: DataFrame, text: str = "text") -> tuple[PipelineModel, float]:
    """The classifier and the probability that it must give a family."""
    rows = materialize(_with_ngrams(training_paragraphs(docs, text)), "licence-training")
    steps = [HashingTF(inputCol="_ngrams", outputCol="features", numFeatures=1 << 13, binary=True),
             LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)]
    model = Pipeline(stages=steps).fit(rows.where("NOT held_out"))
    others = model.transform(rows.where(f"held_out AND label = {len(NOTICES)}"))
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    least = others.agg(F.percentile(best, F.lit(1 - FALSE))).first()[0]
    return model, max(0.5, least or 0.0)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, family, probability, confirmed, paragraph) for every paragraph that states a licence or speaks of licensing.

    family is "unknown" where the classifier is not sure enough or no notice of
    the family confirms it. Lines that state a licence come by themselves; the
    run of lines that they are in comes if it states another. Null texts have no paragraphs; keys may repeat or
    be null; an empty table gives no rows.
    """
    model, least = train(docs, text)
    found = model.transform(_with_ngrams(_paragraphs(docs.select(key, text), text, stated=True)))
    scores = vector_to_array("probability")
    found = found.withColumn("_scores", F.slice(scores, 1, len(NOTICES))).withColumn("probability", F.array_max("_scores"))
    at = F.array_position("_scores", F.col("probability")).cast("int")
    notices = docs.sparkSession.createDataFrame(
        [(i + 1, n) for i, name in enumerate(NOTICES) for n in NOTICES[name]], "at int, _paragraph string").coalesce(1)
    pairs = _with_ngrams(notices).groupBy("at").agg(F.collect_list("_pairs").alias("notices"))
    share = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("_pairs"))) / F.size(F.array_distinct(n))))
    judged = found.withColumn("at", at).join(F.broadcast(pairs), "at").withColumn("confirmed", share >= CONFIRM)  # one row a family
    sure = (F.col("probability") >= least) & F.col("confirmed")
    family = F.when(sure, F.element_at(F.array(*map(F.lit, NOTICES)), F.col("at"))).otherwise("unknown")
    judged = judged.withColumn("family", family)
    # The lines of a run are few rows, so a window over them is small.
    run = Window.partitionBy("_run")
    by_line = F.collect_set(F.when((F.col("_lines") == 1) & (F.col("family") != "unknown"), F.col("family"))).over(run)
    by_run = F.max((F.col("_lines") > 1) & (F.col("family") != "unknown")).over(run)
    judged = judged.withColumn("_by_line", by_line).withColumn("_by_run", by_run)
    new = (F.col("family") != "unknown") & ((F.col("_lines") == 1) | ~F.array_contains("_by_line", F.col("family")))
    mentioned = (F.col("family") == "unknown") & (F.col("_lines") == 1) & ~F.col("_by_run") & F.col("_paragraph").rlike(TERMS)
    return judged.where(new | mentioned).select(
        key, "family", "probability", "confirmed", F.col("_paragraph").alias("paragraph"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the licence families it states, and how many paragraphs state or only mention a licence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = F.when(F.col("family") != "unknown", F.col("family"))
    stated = find_licenses(docs).groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_set(known)), ",").alias("licenses"), F.count(known).alias("n_stated"),
        F.count(F.when(F.col("family") == "unknown", 1)).alias("n_unknown"))
    none = {"licenses": "", "n_stated": 0, "n_unknown": 0}
    return docs.select("doc_id").join(stated, "doc_id", "left").fillna(none)
