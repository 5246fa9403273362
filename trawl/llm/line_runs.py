"""Delete runs of lines that an earlier document, or an earlier place of the same one, has too.

The corpus is a sequence of line ids. Suffixes that start with the same lines
are neighbours in its suffix array: an interval of common prefix. The intervals
are found by joining names. Two places share ``n + 1`` lines if they share ``n``
lines and the places one further on share ``n`` too. A run is named after the
first place that has it. Only lines that occur twice or more take part, and names
stop growing at ``min_lines``: where two places share a longer run, all of it is
covered by runs of that length, so deeper intervals would delete nothing more.
Every length up to there is named, as a run of fewer lines counts if it is long.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.session import cut

#: Repeats with fewer lines and fewer words, such as headings and stock phrases, stay.
MIN_LINES, MIN_WORDS = 3, 50

_HAS_WORD = r"[^\x20\x09-\x0D]"
_WORD = re.compile(_HAS_WORD)
#: Scripts written without spaces; two of their characters count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_COUNTED = rf"[{_UNSPACED}]{{2}}|[^\x20\x09-\x0D{_UNSPACED}]++"


def _count_words(line: Column) -> Column:
    """Most lines have single spaces between words, which are quick to count."""
    plain = F.trim(line)
    spaces = F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))
    uneven = plain.contains("  ") | plain.contains("\t") | plain.contains("\r") | (F.octet_length(plain) > 1.5 * F.length(plain))
    return F.when(uneven, F.regexp_count(plain, F.lit(_COUNTED))).otherwise(spaces + 1)


def _named(runs: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Name each run that occurs again after its first place; other runs go."""
    first = runs.groupBy(*keys).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return cut(runs.join(first, keys).select("place", "first", "words", "last"), name)


def repeated_lines(lines: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Places of lines in runs of at least ``min_lines`` lines or ``min_words`` words that begin at an earlier place too.

    ``lines`` has ``place`` (a struct that ends with the line number ``line`` and gives the order),
    ``id``, equal for equal lines, and ``words``, how many the line has. Returns ``place``.
    """
    names = _named(lines.withColumn("last", F.col("words")), ["id"], "line-runs")  # words of the run and of its last line
    found = []
    for length in range(1, min_lines + 1):
        if length > 1:
            further = names.select(F.col("place").withField("line", F.col("place.line") - 1).alias("place"),
                                   F.col("first").alias("then"), F.col("last").alias("added"))
            longer = names.withColumnRenamed("first", "head").join(further, "place")
            longer = longer.select("place", "head", "then", (F.col("words") + F.col("added")).alias("words"), F.col("added").alias("last"))
            names = _named(longer, ["head", "then"], "line-runs")
        later = names.where("first < place")
        found.append((later if length == min_lines else later.where(F.col("words") >= min_words)).select("place", F.lit(length).alias("length")))
    return reduce(DataFrame.union, found).select(F.explode(F.transform(
        F.sequence(F.lit(0), F.col("length") - 1),
        lambda i: F.col("place").withField("line", F.col("place.line") + i))).alias("place")).distinct()


def remove_line_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete repeated runs of lines from ``text``, all but the first copy.

    A run counts if it has ``min_lines`` lines or ``min_words`` words, so a long paragraph on one line does too.
    Returns ``row`` (the whole input row, with the text that is left), ``n_lines`` and
    ``n_removed``. Lines are separated by newlines; those without a word are not counted and
    stay. Copies are ordered by ``doc_id`` (null last), then by text. Rows with the same id and
    text are one document and treated alike. A null text stays null.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), text.alias("text"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc"),
        F.xxhash64(text).alias("text")).alias("doc"))
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(_HAS_WORD))
    ids = F.transform(worded, lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), _count_words(line).alias("words")))
    lines = keyed.select("doc", ids.alias("ids")).groupBy("doc").agg(F.first("ids").alias("ids"))
    lines = lines.select("doc", F.posexplode("ids").alias("line", "id")).select(
        F.struct("doc.*", "line").alias("place"), F.struct("id.a", "id.b").alias("id"), "id.words")
    removed = repeated_lines(lines, min_lines, min_words).groupBy(F.struct("place.unnamed", "place.doc", "place.text").alias("doc")).agg(
        F.collect_set("place.line").alias("removed"))
    left = keyed.withColumn("n_lines", F.size(worded).cast("bigint")).join(removed, "doc", "left")
    kept = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.arrow_udf(_without, "string")("text", "removed"))
    return left.select(F.col("row").withField("text", kept).alias("row"), "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"))


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The texts without the numbered lines; lines without a word have no number."""
    out = []
    for text, gone in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        if gone:
            gone, number, kept = set(gone), -1, []
            for line in text.split("\n"):
                worded = _WORD.search(line) is not None
                number += worded
                if not (worded and number in gone):
                    kept.append(line)
            text = "\n".join(kept)
        out.append(text)
    return pa.array(out, pa.string())
