"""Licence notices in documents: exact phrases and near copies of known notices.

Phrases are found where their words stand consecutively. Near copies are found
by an exact set-similarity join between text blocks and notice templates: a
block meets a template when it holds at least ``CONTAINMENT`` of the template's
distinct words. Template words are ordered from the rarest in the corpus to the
most common. A block that holds enough of them must hold one of the first few
(prefix filter), must have enough words at all (length filter), and after its
first match the template must have enough words left (positional filter). What
passes is counted exactly. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.quality_rules import UPPER

# Words are runs of ASCII letters and digits and of characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8
BLOCK_WORDS, BLOCK_STEP = 48, 24

PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

# Sentences from every paragraph of common public licence notices, at most BLOCK_STEP
# words each. Sentences that several licences share almost word for word are left out.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy "
            "modify merge publish distribute sublicense and or sell copies"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the software"),
    ("mit", "in no event shall the authors or copyright holders be liable for any claim damages or other "
            "liability whether in an action of contract"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the "
                 "license is distributed on an as is basis"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without "
            "even the implied warranty of"),
    ("gpl", "you should have received a copy of the gnu general public license along with this program if not"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions "
            "and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions "
            "and the following disclaimer in the documentation"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior "
            "written permission"),
    ("bsd", "procurement of substitute goods or services loss of use data or profits or business interruption "
            "however caused and on any theory of liability"),
    ("cc-by", "this work is licensed under a creative commons attribution international license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl-2", "if a copy of the mpl was not distributed with this file you can obtain one at"),
]

# What a Creative Commons notice may add to "attribution", in the order of the licence names.
CC_TERMS = [("-nc", "non ?commercial"), ("-nd", "no ?deriv[a-z]*"), ("-sa", "share ?alike")]
CC_TERM_WORDS = ["noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "derivative",
                 "derivs", "sharealike", "alike"]


def license_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places, from 0, where the words of ``phrase`` stand consecutively."""
    wanted = phrase.split()
    first = F.filter(F.transform(words, lambda word, i: F.when(word == wanted[0], i)),
                     lambda i: i.isNotNull())
    return F.filter(first, lambda i: F.slice(words, i + 1, len(wanted)) == F.array(*map(F.lit, wanted)))


def _labelled_starts(words: Column, phrase: str, label: str) -> Column:
    """Array of (start, label); only a text with all words of the phrase is searched."""
    has_all = F.forall(F.array(*map(F.lit, phrase.split())), lambda word: F.array_contains(words, word))
    return F.when(has_all, F.transform(
        phrase_starts(words, phrase), lambda i: F.struct(i.alias("start"), F.lit(label).alias("label"))))


def cc_labels(words: Column) -> Column:
    """Labels of the Creative Commons licences that a text with such a notice names.

    The terms right after each "commons attribution" decide, so a plain notice and one
    with more terms both count. A notice without those two words, as in a near copy,
    takes the terms found anywhere in the text.
    """
    text = F.array_join(words, " ")
    terms = "|".join(pattern for _, pattern in CC_TERMS)
    named = F.regexp_extract_all(text, F.lit(rf"\bcommons attribution((?: (?:{terms})\b)*)"), F.lit(1))
    places = F.when(F.size(named) > 0, F.array_distinct(named)).otherwise(F.array(text))
    labels = F.transform(places, lambda place: F.concat(F.lit("cc-by"), *[
        F.when(place.rlike(rf"\b{pattern}\b"), ending).otherwise("") for ending, pattern in CC_TERMS]))
    return (F.when(F.arrays_overlap(words, F.array(*map(F.lit, CC_TERM_WORDS))), labels)
            .otherwise(F.array(F.lit("cc-by"))))


def ordered_templates(words: DataFrame, templates: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Each template's distinct words, rarest in the corpus first.

    ``words`` has the column ``words``. Frequencies are counted over all
    documents, but only for template words, so the result is small.
    """
    vocabulary = sorted({word for _, text in templates for word in text.split()})
    rows = (words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
            .groupBy("word").count().collect())
    counts = {row["word"]: row["count"] for row in rows}
    return [(label, sorted(set(text.split()), key=lambda word: (counts.get(word, 0), word)))
            for label, text in templates]


def needed(size: int, containment: float = CONTAINMENT) -> int:
    """Words that a block must share with a template of ``size`` distinct words."""
    return max(1, ceil(containment * size - 1e-9))


def matching_blocks(words: DataFrame, templates: list[tuple[str, list[str]]], key: str = "doc_id",
                    containment: float = CONTAINMENT) -> DataFrame:
    """Every (document, block, template) whose containment meets the threshold.

    ``words`` has ``key`` and ``words``; ``templates`` come from
    ``ordered_templates``. Blocks of ``BLOCK_WORDS`` words start every
    ``BLOCK_STEP`` words, so each run of up to ``BLOCK_STEP`` words lies within
    one block. Returns ``key, first_word, label, containment``.
    """
    spark = words.sparkSession
    entries = [(number, label, position, word, len(ordered), needed(len(ordered), containment), ordered)
               for number, (label, ordered) in enumerate(templates)
               for position, word in enumerate(ordered[:len(ordered) - needed(len(ordered), containment) + 1])]
    prefixes = spark.createDataFrame(
        entries, "template int, label string, position int, word string, size int, needed int, ordered array<string>")
    rare = F.array(*[F.lit(word) for word in sorted({entry[3] for entry in entries})])
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_STEP))
    blocks = (words.where(F.arrays_overlap("words", rare))
              .select(key, "words", F.explode(starts).alias("first_word"))
              .select(key, "first_word", F.array_distinct(
                  F.slice("words", F.col("first_word") + 1, BLOCK_WORDS)).alias("block")))
    candidates = (blocks.select("*", F.explode(F.array_intersect("block", rare)).alias("word"))
                  .join(F.broadcast(prefixes), "word")
                  .where((F.size("block") >= F.col("needed"))
                         & (F.col("size") - F.col("position") >= F.col("needed"))))
    shared = F.size(F.array_intersect("block", "ordered"))
    return (candidates.where(shared >= F.col("needed"))
            .select(key, "first_word", "template", "label", (shared / F.col("size")).alias("containment"))
            .distinct().drop("template"))


def scan_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases: list[tuple[str, str]] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Return one row per document with the licences that it names.

    Columns: ``key, n_words, n_base`` (all places of phrases), ``first_word`` and
    ``last_word`` (least and greatest start of a phrase, else null),
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; the second
    adds labels of near copies of notices, with the terms of Creative Commons
    licences), and ``score``: 1 with a phrase, else
    the best containment found, else 0. Null text has no words. Rows of one key
    share the labels of near copies.
    """
    words = documents.select(key, license_words(F.col(text)).alias("words"))
    found = (matching_blocks(words, ordered_templates(words, templates or TEMPLATES), key)
             .groupBy(key).agg(F.collect_set("label").alias("near"), F.max("containment").alias("best")))
    base = words.select(key, F.size("words").cast("long").alias("n_words"),
                        F.flatten(F.array_compact(F.array(*[
                            _labelled_starts(F.col("words"), phrase, label)
                            for phrase, label in phrases or PHRASES]))).alias("places"),
                        cc_labels(F.col("words")).alias("cc"))
    base_labels = F.array_sort(F.array_distinct("places.label"))
    near = F.when(F.array_contains("near", "cc-by"), F.array_union(F.array_remove("near", "cc-by"), "cc")
                  ).otherwise(F.coalesce("near", F.array().cast("array<string>")))
    return (base.join(found, key, "left")
            .select(key, "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places.start").cast("long").alias("first_word"),
                    F.array_max("places.start").cast("long").alias("last_word"),
                    F.array_join(base_labels, ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(base_labels, near)), ",").alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
