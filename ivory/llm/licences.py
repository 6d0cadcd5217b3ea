"""Find licence notices in texts and tell which licence family they belong to.

A text is read sentence by sentence, however its lines are wrapped, indented or
commented. A logistic regression over pairs and triples of words says how likely
a sentence is a notice of each family, of an unknown one, or none. A family that
it finds likely counts if the sentence also has most of one of its well-known
notices; a notice without any such family is of an unknown licence. The model
learns those from notices whose licence has another name put in, and how sure it
must be is set on families that it has not learned from.
"""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterator

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences by which projects put files and pages under a licence, by licence family.
NOTICES = {
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0.",
    ),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "cc-by-nc-sa": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
}
#: How the words of a text name a licence. A notice that names its licence is confirmed only where the text does, too.
NAMES = {
    "agpl": "gnu affero",
    "apache": "the apache",
    "bsd": "(a|the) bsd",
    "cc-by": r"(attribution|cc by) \d",
    "cc-by-nc": r"(attribution|cc by) (noncommercial|non commercial|nc) \d",
    "cc-by-nc-nd": "(attribution|cc by) (noncommercial|non commercial|nc) (noderiv|no deriv|nd )",
    "cc-by-nc-sa": "(attribution|cc by) (noncommercial|non commercial|nc) (sharealike|share alike|sa )",
    "cc-by-nd": "(attribution|cc by) (noderiv|no deriv|nd )",
    "cc-by-sa": "(attribution|cc by) (sharealike|share alike|sa )",
    "gpl": "gnu general",
    "lgpl": "gnu (lesser|library)",
    "mit": "the mit",
    "mpl": "mozilla public",
    "unlicense": "the unlicense",
}
#: Sentences that speak of licences, rights or permission but are no notices.
MENTIONS = (
    "She lost her driving licence on the way to the station.",
    "The restaurant has a licence to sell wine and beer.",
    "He asked for permission to leave the table.",
    "Smoking is not permitted in any part of the building.",
    "The city gave the traders a license for the market under the bridge.",
    "The license for this software costs forty euros a year.",
    "They talked about copyright and the history of printing.",
    "The court found that the copyright had expired in the year of the fire.",
    "The pilot had to renew his license before the end of the month.",
    "The land was redistributed among the people of the village.",
    "All passengers need the permission of the captain to go on deck.",
    "The company licensed its name to a maker of shoes.",
    "Her first novel entered the public domain after seventy years.",
    "Without a fishing license you may not use the lake in summer.",
    "All rights reserved.",
    "The terms of the licence were discussed at the meeting of the council.",
    "Many people compare the GPL with the MIT license.",
    "Copyright by the authors.",
    "Taking pictures is permitted in the museum except in the main hall.",
    "This program teaches children how to read, with the permission of their parents.",
    "The state redistributes income through taxes.",
    "He used the software under a license from his employer.",
)
UNKNOWN = "unknown"
FAMILIES = tuple(sorted(NOTICES))
#: Words that stand for licences by name. With others in their place, a notice is one of an unknown licence.
NAME_WORDS = frozenset("affero apache attribution bsd by cc commons creative general gnu lesser mit mozilla nc nd "
                       "noderivatives noncommercial public sa sharealike unlicense".split())
#: Words without one of which a sentence is no notice.
TERMS = (r"(?i)licen[cs]|lizen[sz]|copyright|copyleft|permission|permitted|redistribut|public\W+domain|"
         r"creative\W+commons|gpl|\bcc\W+by\b|\bcc0")
#: Where one sentence ends and the next begins: at a stop before a capital, or at a line without a word.
SENTENCE_END = r"""(?<=[.!?:;])[\s#*/%>-]++(?=[\p{Lu}"(])|\n[^A-Za-z0-9\n]*+\n"""
#: Longer sentences are read in overlapping stretches of so many words. Half of them hold any well-known notice.
STRETCH_WORDS = 100
#: Sentences of the corpus that the model learns from as text without a notice.
SAMPLE_SENTENCES = 1_000
#: Copies of each notice and mention that the model sees between other words.
SURROUNDED = 4
#: How likely the model must find a family. A sentence can have notices of several.
LIKELY = 0.2
#: Share of a notice's word pairs that a sentence must have to confirm its family.
CONFIRMED = 0.7
FEATURES = 1 << 14
#: Families that are left out of the model together, to learn how notices of unfamiliar licences score.
FOLDS = (
    ("bsd", "mit", "unlicense"),
    ("cc-by", "cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "cc-by-sa", "mpl"),
    ("agpl", "apache", "gpl", "lgpl"),
)

_GAPS = "[^a-z0-9]+"


def _words(text: str) -> list[str]:
    return [word for word in re.split(_GAPS, text.lower()) if word]


def sentences(docs: DataFrame) -> DataFrame:
    """The sentences of ``text`` that may be notices, as ``words``, with the ``doc_id``.

    ``sentence`` tells them apart over all rows, and ``stretch`` the parts of a long one.
    """
    found = docs.where(F.col("text").rlike(TERMS)).select("doc_id", F.explode(F.filter(
        F.split("text", SENTENCE_END), lambda sentence: sentence.rlike(TERMS))).alias("text"))
    words = found.select("doc_id", F.monotonically_increasing_id().alias("sentence"),
                         F.array_remove(F.split(F.lower("text"), _GAPS), "").alias("words"))
    half = STRETCH_WORDS // 2
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - half - 1), F.lit(half))
    return words.select("doc_id", "sentence", F.posexplode(F.transform(
        starts, lambda start: F.slice("words", start + 1, STRETCH_WORDS))).alias("stretch", "words")).where(
        F.array_join("words", " ").rlike(TERMS))


def hashed(rows: DataFrame) -> DataFrame:
    """Add the model's ``features`` and the word ``pairs`` to rows with ``words``."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)
    triples = NGram(n=3, inputCol="words", outputCol="triples").transform(pairs)
    runs = triples.withColumn("runs", F.concat("pairs", "triples")).drop("triples")
    return HashingTF(inputCol="runs", outputCol="features", numFeatures=FEATURES, binary=True).transform(runs).drop("runs")


def _sample(docs: DataFrame) -> list[list[str]]:
    """Words of sentences that cannot be notices, one each from as many documents; the same ones every time."""
    parts = F.filter(F.split("text", SENTENCE_END), lambda part: ~part.rlike(TERMS) & part.rlike("[A-Za-z]"))
    rows = (docs.select("text", F.xxhash64("doc_id", "text").alias("order")).where("text IS NOT NULL")
            .orderBy("order").limit(SAMPLE_SENTENCES)
            .select(parts.alias("parts"), "order").where("size(parts) > 0")
            .select(F.element_at("parts", (F.pmod("order", F.size("parts")) + 1).cast("int")).alias("part"))
            .select(F.slice(F.array_remove(F.split(F.lower("part"), _GAPS), ""), 1, STRETCH_WORDS)))
    return [row[0] for row in rows.collect()]


def _renamed(notice: list[str], names: Iterator[str]) -> list[str]:
    """A notice with one of ``names`` in place of each run of words that name its licence."""
    return [word if word not in NAME_WORDS else next(names) for i, word in enumerate(notice)
            if word not in NAME_WORDS or i == 0 or notice[i - 1] not in NAME_WORDS]


def _examples(plain: list[list[str]]) -> list[tuple[list[str], float, int, bool]]:
    """Words, label (0 for none, 1 for unknown, then ``FAMILIES``), fold and whether to calibrate on them."""
    draw = random.Random(0)
    plain = plain or [[]]
    names = (f"name{draw.random()}" for _ in itertools.count())
    base = [(_words(mention), 0.0, i % len(FOLDS)) for i, mention in enumerate(MENTIONS)]
    for fold, families in enumerate(FOLDS):
        for family in families:
            for notice in map(_words, NOTICES[family]):
                base.append((notice, FAMILIES.index(family) + 2.0, fold))
    rows = [(words, 0.0, -1, False) for words in plain]
    for words, label, fold in base:
        rows.append((words, label, fold, True))
        if label and NAME_WORDS.intersection(words):
            rows += [(_renamed(words, names), 1.0, fold, False) for _ in range(SURROUNDED)]
        for _ in range(SURROUNDED):
            before, after = draw.choice(plain), draw.choice(plain)
            rows.append((before[:draw.randint(0, 30)] + words + after[:draw.randint(0, 30)], label, fold, False))
    return rows


def _best_cut(notices: list[float], others: list[float]) -> float:
    """The score that best parts notices from other text, midway between the two nearest to it."""
    scores = sorted({0.0, 1.0, *notices, *others})
    cuts = [(a + b) / 2 for a, b in zip(scores, scores[1:])]
    return max(cuts, key=lambda cut: (sum(x > cut for x in notices) / len(notices)
                                      - sum(x > cut for x in others) / len(others), cut))


def notice_model(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """A model of the families, and how sure it must be that a sentence is a notice of an unknown one.

    That is set on families and mentions that a model has not learned from. It
    doesn't depend on what notices ``docs`` has: only sentences that cannot be
    notices are taken from there, ``SAMPLE_SENTENCES`` at most.
    """
    rows = docs.sparkSession.createDataFrame(_examples(_sample(docs)),
                                             "words array<string>, label double, fold int, whole boolean")
    examples = hashed(rows).select("features", "label", "fold", "whole").coalesce(1).cache()
    regression = LogisticRegression(family="multinomial", regParam=0.001, maxIter=30)
    notices, others = [], []
    for fold in range(len(FOLDS)):
        model = regression.fit(examples.where(F.col("fold") != fold))
        for row in model.transform(examples.where((F.col("fold") == fold) & F.col("whole"))).collect():
            (notices if row["label"] else others).append(1 - float(row["probability"][0]))
    model = regression.fit(examples)
    examples.unpersist()
    return model, _best_cut(notices, others)


def _names(family: str, text: str) -> bool:
    return re.search(rf"\b{NAMES[family]}", " ".join(_words(text))) is not None


def _confirmed(family: str) -> Column:
    """Whether ``pairs`` has most of one of a family's notices, and ``words`` the licence's name where that has it."""
    named = F.array_join("words", " ").rlike(rf"\b{NAMES[family]}")
    found = F.lit(False)
    for notice in NOTICES[family]:
        words = _words(notice)
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        holds = F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs)))) >= CONFIRMED * len(pairs)
        found = found | (holds & named if _names(family, notice) else holds)
    return found


def with_families(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``families``: those of ``FAMILIES`` that are likely and confirmed, else ``unknown`` for a sure notice.

    Reads ``words``, ``pairs`` and ``chances``: of no notice, of an unknown family, then of each.
    """
    chance = {family: F.col("chances")[i + 2] for i, family in enumerate(FAMILIES)}
    known = F.array_compact(F.array(*[F.when((chance[family] >= LIKELY) & _confirmed(family), family)
                                      for family in FAMILIES]))
    return scored.withColumn("families", known).withColumn("families", F.when(
        (F.size("families") == 0) & (1 - F.col("chances")[0] > threshold), F.array(F.lit(UNKNOWN)))
        .otherwise(F.col("families")))


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per sentence of ``docs`` and licence family it has a notice of.

    Returns ``doc_id``, ``family``, ``score`` (how sure the model is that it is
    a notice) and ``words``. ``family`` is ``unknown`` for what reads like a
    notice but is no well-known one. A null or empty text has none, an empty
    table gives no rows, and repeated rows give repeated results.
    """
    model, threshold = notice_model(docs)
    scored = model.transform(hashed(sentences(docs))).withColumn("chances", vector_to_array("probability"))
    hits = (with_families(scored, threshold).withColumn("score", 1 - F.col("chances")[0])
            .select("doc_id", "sentence", F.explode("families").alias("family"), F.struct("score", "words").alias("best")))
    found = hits.groupBy("sentence", "doc_id").agg(F.collect_set("family").alias("families"), F.max("best").alias("best"))
    # Part of a well-known notice, at the end of a stretch, is no unknown one.
    known = F.array_remove("families", UNKNOWN)
    return found.select("doc_id", F.explode(F.when(F.size(known) > 0, known).otherwise(F.col("families"))).alias("family"),
                        "best.score", "best.words")


def document_licences(docs: DataFrame) -> DataFrame:
    """``doc_id`` of each row with the ``licences`` found in it, sorted, and its number of notices.

    Rows that share a ``doc_id`` share what is found in any of them.
    """
    found = find_licences(docs).groupBy("doc_id").agg(
        F.array_join(F.sort_array(F.collect_set("family")), ",").alias("licences"), F.count("*").alias("n_notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.lit("")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
