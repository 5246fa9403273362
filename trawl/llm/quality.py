"""Quality rules: counts that show repetition and junk, and distance from what a language looks like.

A document is compared with its language by two histograms: classes of
characters, and common words. Jensen-Shannon distance (0 to 1) measures how far
apart the document's and the language's histograms are. Everything is a column
expression; the texts stay in the scan and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.session import cut

#: Words that are frequent in ordinary text: English, German, French, Spanish.
COMMON_WORDS = (
    "the of and to in is that was for it with as on be at by",
    "der die das und in von zu mit den im für ist des sich nicht auf",
    "de la le et les des en un une du dans que est pour qui par",
    "de la que el en y a los se del las un por con una su",
)
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_SHARE = 30
#: Texts below this many words don't shape a language's reference.
MIN_WORDS_FOR_REFERENCE = 60
#: The mean of both distances may be this, and more the fewer words there are to judge by.
MAX_DISTANCE, SHORT_TEXT_MARGIN = 0.19, 3.0
#: A language has a reference if so many texts shape it; the mean of fewer follows single texts.
LEAST_TEXTS = 20

_SPACE = r"\x20\x09-\x0D"


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[{characters}]++", ""))


def _histograms(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep``, what the rules count, and both histograms as shares.

    The n-th word of each language's list counts in the n-th bin of the second; the last bin holds all other words.
    """
    languages = [line.split() for line in COMMON_WORDS]
    known = F.array(*(F.lit(w) for line in languages for w in line))
    longest = max(len(w.encode()) for line in languages for w in line)
    bins = "abcdefghijklmnopqrstuvwxyz"[: len(languages[0])]

    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = text
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    docs = docs.select(*keep, text.alias("_text"), spaced.alias("_spaced"), F.regexp_replace(text, rf"[a-z{_SPACE}]++", "").alias("_rest"))
    docs = docs.select(
        "*", F.array_remove(F.split("_spaced", " "), "").alias("_words"),
        F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).alias("word_chars"),
        F.length("_rest").alias("_n0"), _length_without(F.col("_rest"), "A-Z").alias("_n1"),
        _length_without(F.col("_rest"), "A-Z0-9").alias("_n2"),
        _length_without(F.col("_rest"), r"A-Z0-9.,;:!?'\"()\-").alias("_n3"),
        _length_without(F.col("_rest"), r"\x00-\x7F").alias("_n4"),
        (F.length("_rest") - F.length(F.translate("_rest", SYMBOLS, ""))).cast("bigint").alias("n_symbols")).drop("_spaced", "_rest")
    short = F.filter("_words", lambda w: F.octet_length(w) <= longest)
    found = F.filter(F.transform(short, lambda w: F.array_position(known, w)), lambda at: at > 0)
    bin_of = F.transform(found, lambda at: F.substring(F.lit(bins), ((at - 1) % len(bins) + 1).cast("int"), F.lit(1)))
    docs = docs.select("*", F.array_join(bin_of, "").alias("_found"))
    n = F.col
    classes = F.array(
        n("word_chars") - n("_n0"), n("_n0") - n("_n1"), n("_n1") - n("_n2"), n("_n2") - n("_n3"), n("_n3") - n("_n4"), n("_n4"))
    counts = [F.length("_found") - F.length(F.replace("_found", F.lit(b), F.lit(""))) for b in bins]
    common = F.array(*counts, F.size("_words") - F.length("_found"))
    return docs.withColumns({
        "_classes": F.transform(classes, lambda x: x / F.greatest(n("word_chars"), F.lit(1))),
        "_common": F.transform(common, lambda x: x / F.greatest(F.size("_words"), F.lit(1)))})


def _mean(histogram: str, size: int) -> Column:
    return F.array(*(F.avg(F.get(histogram, F.lit(i))) for i in range(size)))


def language_references(docs: DataFrame) -> DataFrame:
    """Mean histograms of each language with enough documents. Texts too short for a histogram don't count."""
    return _references(_histograms(docs, [F.col("lang").alias("_lang")]).withColumn("n_words", F.size("_words")))


def _references(measured: DataFrame) -> DataFrame:
    long_enough = measured.where(F.col("_lang").isNotNull() & (F.col("n_words") >= MIN_WORDS_FOR_REFERENCE))
    means = long_enough.groupBy(F.col("_lang").alias("lang")).agg(
        F.count("*").alias("n"), _mean("_classes", 6).alias("classes"), _mean("_common", len(COMMON_WORDS[0].split()) + 1).alias("common"))
    return means.where(F.col("n") >= LEAST_TEXTS).drop("n")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 if equal, 1 if nothing is shared."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def _repeated_words(windows: str) -> Column:
    """Words covered by the windows marked in ``_again`` (sorted starts)."""
    return F.aggregate(
        F.transform(windows, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(windows, i + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)


def judge_quality(docs: DataFrame, keep: list[str] | None = None, references: DataFrame | None = None) -> DataFrame:
    """Measure each document and decide whether to keep it.

    ``docs`` needs ``text`` and ``lang``. Returns ``row`` (the columns ``keep`` of the input, all by default) and

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``;
    - ``base_failed``: fewer than 20 words, or over 30% of them in repeated 8-word windows;
    - ``character_distance``, ``common_distance``: from the histograms of the document's
      language; null if the language is null or has too few documents for a reference;
    - ``kept``: not failed, and near enough on average if there is a reference. Short texts
      get a margin, as few words make a rough histogram.

    A null text counts as empty and fails. Equal rows get equal verdicts. ``references``
    come from ``language_references`` over ``docs`` unless given.
    """
    measured = _histograms(docs, [F.struct(*(keep or ["*"])).alias("row"), F.col("lang").alias("_lang")])
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    measured = measured.select("*", F.size("_words").cast("bigint").alias("n_words"), lines.alias("_lines"), hashes.alias("_hashes"))
    for done in (1, 2, 4):  # hashes of 2, 4 and then 8 words in a row
        measured = measured.withColumn("_hashes", F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + done))))
    measured = measured.select("*", F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))).alias("_windows"))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    measured = measured.select("*", F.when(repeats, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    twice = F.transform("_sorted", lambda w, k: F.when(
        (w["h"] == F.when(k > 0, F.get("_sorted", k - 1)["h"])) | (w["h"] == F.get("_sorted", k + 1)["h"]), w["i"]))
    measured = measured.select("*", F.array_sort(F.filter(twice, lambda i: i.isNotNull())).alias("_again"))
    measured = measured.select(
        "*", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_repeated_words("_again"), F.lit(0)).cast("bigint").alias("n_repeat_words"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    measured = cut(measured.select(
        "row", "n_words", F.col("word_chars").cast("bigint"), "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "_lang", "_classes", "_common"), "quality-measures")

    references = cut(_references(measured) if references is None else references, "quality-references")
    measured = measured.join(references, F.col("_lang") == references["lang"], "left")
    distances = {
        "character_distance": F.when(F.col("classes").isNotNull(), jensen_shannon(F.col("_classes"), F.col("classes"))),
        "common_distance": F.when(F.col("common").isNotNull(), jensen_shannon(F.col("_common"), F.col("common")))}
    judged = measured.drop("_lang", "lang").select("*", *(d.alias(name) for name, d in distances.items())).drop(
        "_classes", "_common", "classes", "common")
    distance = (F.col("character_distance") + F.col("common_distance")) / 2
    alike = distance <= MAX_DISTANCE + SHORT_TEXT_MARGIN / F.greatest(F.col("n_words"), F.lit(1))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(alike, F.lit(True)))
