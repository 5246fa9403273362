"""Find license notices by an exact set-similarity join of text blocks with notice templates.

A block is a line of text, or the words around a line break, as notices are often
wrapped. It matches a template if it has at least ``threshold`` of the template's
distinct words. Template words are ordered by how many blocks of
the corpus have them, rarest first. A match must then have one of the first
few words (prefix filter), enough template words at all (length filter), and
enough of them from its first shared word on (position filter); only blocks
that pass all three are compared. The templates are few, so each text is
joined in place and never shuffled.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices and the label each one gives. No notice may hold all words of another, as both would match.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is licensed under the GNU General Public License, version 2": "gpl-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0": "mpl-2",
    "All rights reserved": "all-rights-reserved",
}
#: Phrases that count wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
THRESHOLD = 0.9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All that separates words: ASCII other than letters and digits.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _template_words(notice: str) -> list[str]:
    return list(dict.fromkeys(re.findall(r"[a-z0-9]+", notice.lower())))


def _needed(words: list[str], threshold: float) -> int:
    return math.ceil(threshold * len(words) - 1e-9)


def _plain(text: Column) -> Column:
    """Lower-case words with single spaces between them; line breaks stay."""
    return F.regexp_replace(F.lower(text), r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]++", " ")


def _blocks(text: Column, words: list[str]) -> Column:
    """The template words of each line, in the order of ``words``."""
    known = F.array(*map(F.lit, words))
    return F.transform(F.split(_plain(text), "\n"), lambda line: F.array_intersect(known, F.split(line, " ")))


def _wrapped(text: Column, words: list[str], reach: int) -> Column:
    """The template words around each line break: in the last ``reach`` words of the line before it and the next ``reach`` after it.

    A notice of up to ``reach`` words is whole around the first break in it, over however many lines it goes.
    """
    known = F.array(*map(F.lit, words))
    lines = F.split(F.trim(F.regexp_replace(_plain(text), r" ?\n[ \n]*+", "\n")), "\n")
    heads = F.transform(lines, lambda line: F.slice(F.split(line, " "), 1, reach))

    def around(line: Column, i: Column) -> Column:
        after = F.slice(F.flatten(F.slice(heads, i + 2, F.lit(reach))), 1, reach)
        return F.array_intersect(known, F.concat(F.slice(F.reverse(F.split(line, " ")), 1, reach), after))

    return F.transform(lines, around)


def rarest_first(docs: DataFrame, templates: dict[str, str]) -> list[str]:
    """The templates' words by the number of text blocks that have them, fewest first."""
    words = sorted({w for notice in templates for w in _template_words(notice)})
    found = docs.select(F.explode(F.flatten(_blocks(F.col("text"), words))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _containment(notice: str, order: list[str], threshold: float) -> Column:
    """The largest share of the template's words in one block of ``_blocks``, if it reaches the threshold, else 0."""
    words = sorted(_template_words(notice), key=order.index)
    needed = _needed(words, threshold)
    template, prefix = F.array(*map(F.lit, words)), F.array(*map(F.lit, words[: len(words) - needed + 1]))

    def candidate(block: Column) -> Column:
        first_shared = F.array_position(block, F.get(F.array_intersect(prefix, block), F.lit(0)))
        return (F.size(block) >= needed) & F.arrays_overlap(block, prefix) & (F.size(block) - first_shared + 1 >= needed)

    shared = F.transform(F.filter("_blocks", candidate), lambda block: F.size(F.array_intersect(template, block)))
    most = F.coalesce(F.array_max(shared), F.lit(0))
    return F.when(most >= needed, most / len(words)).otherwise(0.0)


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Find license notices and phrases in ``text``.

    Returns ``row`` (the whole input row) and

    - ``n_words``: runs of letters, digits and non-ASCII characters;
    - ``n_phrases``, ``first_word``, ``last_word``: places where a phrase's words stand in a
      row, and the smallest and largest word number (from 0) at which one starts, else null;
    - ``phrase_labels``, ``labels``: of the phrases, and of phrases and templates, sorted;
    - ``score``: the best containment of a template in a line or around a line break, or 1 if there is a phrase.

    Null and empty texts have no words and no labels. Equal rows get equal results. Letters
    are compared without case; of non-ASCII letters only their lower-case form counts.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    order = rarest_first(docs, templates)
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, f"[{_GAP}]++", " ")), F.lit(" "))
    found = docs.select(F.struct("*").alias("row"), text.alias("_text"), spaced.alias("_spaced"), _blocks(text, order).alias("_blocks"))
    # Only a text that has enough words of a template, wherever they stand, can hold it wrapped.
    found = found.withColumn("_all", F.array_distinct(F.flatten("_blocks")))
    possible = reduce(Column.__or__, (
        F.size(F.array_intersect("_all", F.array(*map(F.lit, _template_words(notice))))) >= _needed(_template_words(notice), threshold)
        for notice in templates))
    reach = max(len(re.findall(r"[a-z0-9]+", notice.lower())) for notice in templates)
    found = found.select("row", "_spaced", F.when(possible, F.concat("_blocks", _wrapped(F.col("_text"), order, reach))).otherwise(F.col("_blocks")).alias("_blocks"))
    fewest = min(_needed(_template_words(notice), threshold) for notice in templates)
    any_phrase = "(?i) (?:" + "|".join(phrases) + ") "
    found = found.select(
        "row", F.when(F.col("_spaced") == "  ", 0).otherwise(_count_spaces(F.col("_spaced")) - 1).alias("_n"),
        F.when(F.col("_spaced").rlike(any_phrase), F.translate("_spaced", _UPPER, _LOWER)).alias("_places"),
        F.filter("_blocks", lambda block: F.size(block) >= fewest).alias("_blocks"))

    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        there = F.col("_places").contains(f" {phrase} ")
        counts.append(F.when(there, F.regexp_count("_places", F.lit(f" (?={phrase} )"))).otherwise(0))
        firsts.append(F.when(there, _count_spaces(F.substring_index("_places", f" {phrase} ", 1))))
        after = _count_spaces(F.substring_index("_places", f" {phrase} ", -1))
        lasts.append(F.when(there, F.col("_n") - after - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    scores = [_containment(notice, order, threshold) for notice in templates]
    found = found.select(
        "row", F.col("_n").cast("bigint").alias("n_words"), reduce(Column.__add__, counts).cast("bigint").alias("n_phrases"),
        F.array_min(F.array(*firsts)).cast("bigint").alias("first_word"), F.array_max(F.array(*lasts)).cast("bigint").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("_labels"), F.array(*scores).alias("_scores"))
    by_template = F.array(*(F.when(F.get("_scores", F.lit(i)) > 0, F.lit(label)) for i, label in enumerate(templates.values())))
    return found.select(
        "row", "n_words", "n_phrases", "first_word", "last_word", _joined(F.col("_labels")).alias("phrase_labels"),
        _joined(F.concat("_labels", F.array_compact(by_template))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.array_max("_scores")).alias("score"))


def _count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
