"""Group the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced letter. All edits of a
word are generated, but few of them are words. A Bloom filter of the vocabulary, sharded by word length,
is broadcast and turns most of the others away where they are made; only what passes is
shuffled to an exact join with the vocabulary, which removes the rest. A filter holds a bounded number of words. A larger
vocabulary is dealt over several filters, which are probed one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.textbytes import blocks, buffers, mix
from trawl.session import cut

#: Words of fewer letters or occurrences are left out.
MIN_LETTERS, MIN_COUNT = 6, 5
#: A near word is the form of a word that it outnumbers so many times.
FORM_RATIO = 5
#: Words in one broadcast filter, which then takes up to 4 MB, and bits for each word.
FILTER_WORDS, FILTER_BITS = 1 << 20, 32

#: Letters that replace others: a to z and the code points from U+00C0 to U+00FF.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint32)
_BASE = 0x9E3779B97F4A7C15 | 5
_DOWN = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUE = mix(np.arange(256, dtype=np.uint64))


def letter_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of ``[A-Za-z\\u00C0-\\u00FF]``; runs never span texts."""
    lead = data == 0xC3  # begins U+00C0 to U+00FF, and nothing else
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | lead
    letter[1:] |= lead[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = letter[1:] != letter[:-1]
    edge[at] = True
    bounds = np.flatnonzero(edge)
    held = np.flatnonzero(letter[bounds[:-1]])
    starts, ends = bounds[held], bounds[held + 1]
    return starts, ends, np.searchsorted(at, starts, side="right") - 1


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word``, ``n``: how often each run of letters occurs in all texts; only A to Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 22):
            data, at = buffers(batch.column("text"))
            starts, ends, _ = letter_runs(data, at)
            letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            long = letters[ends] - letters[starts] >= min_letters
            bounds = np.stack([starts[long], ends[long]], 1).ravel()  # every other value is a word, those between are not
            both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(len(bounds) - 1, 0), [None, pa.py_buffer(bounds), pa.py_buffer(fold_case(data))])
            found = both.take(pa.array(np.arange(0, len(both), 2))).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


@dataclass
class WordFilter:
    """A blocked Bloom filter for each word length. A word sets four bits of one 64-bit block."""

    first: dict[int, int]  # where the blocks of a length begin
    size: dict[int, int]
    blocks: np.ndarray

    @staticmethod
    def bits(names: np.ndarray) -> np.ndarray:
        found = np.zeros(len(names), np.uint64)
        for shift in (0, 6, 12, 18):
            found |= np.uint64(1) << ((names >> np.uint64(shift)) & np.uint64(63))
        return found

    def places(self, names: np.ndarray, length: int) -> np.ndarray:
        return self.first[length] + ((names >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)).astype(np.int64)

    def may_hold(self, names: np.ndarray, length: int) -> np.ndarray:
        bits = self.bits(names)
        return self.blocks[self.places(names, length)] & bits == bits


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points (one row for each word) of the words of each length."""
    texts = np.array(words.to_pylist(), object)
    lengths = np.array([len(t) for t in texts], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer("".join(texts[rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), length)


def _terms(letters: np.ndarray) -> np.ndarray:
    """What each letter adds to the name of its word, by its place. A name is the mixed sum."""
    powers = np.full(letters.shape[1], _BASE, np.uint64)
    powers[0] = 1
    return _VALUE[letters] * np.multiply.accumulate(powers)


def edits(letters: np.ndarray, known: WordFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words of one length that the filter lets pass: word numbers, and the code points of the edited words.

    Replacements are made towards larger code points only, and no letters are inserted: the other word of the pair finds those.
    """
    n, length = letters.shape
    terms = _terms(letters)
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms, axis=1)], axis=1)
    whole = before[:, -1]
    power = np.uint64(1)
    for i in range(length):
        if length in known.size:
            sums = (whole - terms[:, i])[:, None] + _VALUE[LETTERS] * power
            word, letter = np.nonzero(LETTERS > letters[:, i, None])
            passed = known.may_hold(mix(sums[word, letter]), length)
            word, letter = word[passed], letter[passed]
            edited = letters[word]
            edited[:, i] = LETTERS[letter]
            yield word, edited
        if length - 1 in known.size:
            # Without either of two equal neighbours, the same word is left; the last one stands for both.
            word = np.flatnonzero(letters[:, i] != letters[:, i + 1]) if i + 1 < length else np.arange(n)
            names = mix(before[word, i] + (whole[word] - before[word, i + 1]) * _DOWN)
            word = word[known.may_hold(names, length - 1)]
            yield word, np.delete(letters[word], i, axis=1)
        power = power * np.uint64(_BASE)


def _filters(words: DataFrame) -> Iterator[WordFilter]:
    """Filters that hold all words between them, one at a time."""
    def place(of: WordFilter):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, letters in by_length(batch.column("word")):
                    names = mix(_terms(letters).sum(axis=1, dtype=np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(of.places(names, letters.shape[1])), pa.array(of.bits(names).view(np.int64))], ["block", "bits"])
        return run

    lengths = words.groupBy(F.length("word").alias("length")).count().collect()
    n_filters = -(-sum(r["count"] for r in lengths) // FILTER_WORDS)
    for number in range(n_filters):
        size = {r["length"]: 1 + r["count"] * FILTER_BITS // 64 // n_filters for r in lengths}
        first = dict(zip(size, np.cumsum([0, *size.values()]).tolist(), strict=False))
        empty = WordFilter(first, size, np.zeros(sum(size.values()), np.uint64))
        held = words.where(F.pmod(F.xxhash64("word"), F.lit(n_filters)) == number)
        found = held.select("word").mapInArrow(place(empty), "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        empty.blocks[found.column("block").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        yield empty


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of words that differ by one letter, both ways."""
    def probe(shipped):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters in by_length(batch.column("word")):
                    for word, edited in edits(letters, shipped.value):
                        if len(word):
                            spelled = np.ascontiguousarray(edited).view(f"<U{edited.shape[1]}").ravel()
                            own = batch.take(pa.array(rows[word]))
                            yield pa.RecordBatch.from_arrays([*own.select(["word", "n"]).columns, pa.array(spelled.tolist(), pa.string())], ["word", "n", "near"])
        return run

    spark = words.sparkSession
    pairs = spark.createDataFrame([], "word string, n bigint, near string")
    for known in _filters(words):
        pairs = pairs.union(words.mapInArrow(probe(spark.sparkContext.broadcast(known)), "word string, n bigint, near string"))
    exact = pairs.distinct().join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    exact = cut(exact, "spelling-pairs")
    return exact.select("word", "near", "near_n").union(exact.select("near", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where following ``form`` from each word ends. Every round doubles how far a word has followed."""
    reached = cut(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = cut(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return reached


def group_spellings(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Find the usual form of each word in the ``text`` of all rows.

    Words are runs of letters from A to Z and U+00C0 to U+00FF with at least ``min_letters`` letters and ``min_count``
    occurrences. Returns ``word``, ``n``, ``n_near`` (how many words differ from it by one letter), ``form``, ``form_n``
    and ``root``. ``form`` is the near word with the most occurrences, the smallest by code points among equals, if it has
    ``FORM_RATIO`` times those of the word, else null. ``root`` is where following forms ends, the word itself if it has
    none. Null and empty texts have no words; equal rows count each. An empty table gives an empty result.
    """
    words = cut(count_words(docs, min_letters, min_count), "spelling-words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("most"))
    is_form = -F.col("most.n") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                    F.when(is_form, F.col("most.near")).alias("form"), F.when(is_form, -F.col("most.n")).alias("form_n"))
    found = cut(found, "spelling-forms")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
