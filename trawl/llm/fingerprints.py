"""Fingerprints that show how alike two texts are, from their least probable byte windows.

Every window of six bytes has an entropy. Windows whose entropy is rare in the
corpus say most about a text, so the rarest window of each eight neighbours
becomes a feature. Features go into a chain of Bloom filters, 160 to a filter.
Two chains are compared by the bits they share beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.llm.ordering import n_partitions, range_number
from trawl.llm.textbytes import RollingHash, blocks, least_in_window, mix

WINDOW = 6
NEIGHBOURS = 8
FEATURES_PER_FILTER = 160
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
#: Windows below this share of the greatest entropy, such as runs of one letter, are chosen last.
WEAK = 0.25

_LEVELS = 256
_GAP = b"\0" * (WINDOW + NEIGHBOURS)
_LAST = np.uint64(2**64 - 1)
_HASH = RollingHash(seed=2)
#: How much the sum of c * log2(c) over a window's bytes grows with the c-th copy of a byte, times 2**16.
_GROWTH = np.diff([round(c * np.log2(max(c, 1)) * 65536) for c in range(WINDOW + 1)], prepend=0).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of each window by its start, from 0 to 255. A window's level depends on its bytes alone."""
    if len(data) < WINDOW:
        return np.zeros(0, np.uint8)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    first = np.unique(data[:WINDOW], return_counts=True)[1]
    sums = np.full(len(data) - WINDOW + 1, sum(_GROWTH[: c + 1].sum() for c in first))
    sums[1:] += np.cumsum(_GROWTH[before[WINDOW:] + 1] - _GROWTH[after[: len(data) - WINDOW] + 1])
    most = int(WINDOW * np.log2(WINDOW) * 65536)
    return ((most - sums) * (_LEVELS - 1) // most).clip(0, _LEVELS - 1).astype(np.uint8)


def rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, the rarest over all windows of all texts first; weak levels last."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LEVELS, np.int64)
        for batch in blocks(batches, "text"):
            total += np.bincount(entropy_levels(_joined(batch.column("text").to_pylist())[0]), minlength=_LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(_LEVELS), pa.int64()), pa.array(total)], ["level", "n"])

    sums = docs.select("text").mapInArrow(count, "level bigint, n bigint").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(_LEVELS, np.int64)
    for level, n in sums:
        counts[level] = n
    weak = np.arange(_LEVELS) < WEAK * _LEVELS
    ranks = np.empty(_LEVELS, np.uint64)
    ranks[np.lexsort((np.arange(_LEVELS), counts, weak))] = np.arange(_LEVELS)
    return ranks


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with a gap before and after each, and each text's start and end."""
    encoded = [(t or "").encode() for t in texts]
    sizes = np.array([len(e) for e in encoded], np.int64)
    starts = np.cumsum(sizes + len(_GAP)) - sizes
    return np.frombuffer(_GAP + _GAP.join(encoded) + _GAP, np.uint8), starts, starts + sizes


def digest(texts: list[str | None], ranks: np.ndarray) -> list[np.ndarray]:
    """The filters of each text, one row of 64-bit words for each filter. A text without bytes has none."""
    data, starts, ends = _joined(texts)
    prefix = _HASH.prefix(data)
    hashes = _HASH.windows(prefix, WINDOW)
    values = (ranks[entropy_levels(data)] << np.uint64(56)) | (hashes >> np.uint64(8))
    values[: len(_GAP)] = _LAST
    for start, end in zip(np.maximum(ends - WINDOW + 1, starts).tolist(), (ends + len(_GAP)).tolist(), strict=True):
        values[start:end] = _LAST
    short = np.flatnonzero((ends - starts < WINDOW) & (ends > starts))
    values[starts[short]] = _HASH.ranges(prefix, starts[short], ends[short]) >> np.uint64(8)

    least = least_in_window(values, NEIGHBOURS)
    owner = np.zeros(len(data), np.int32)
    owner[starts[1:]] = 1
    owner = np.cumsum(owner)[NEIGHBOURS - 1 :]  # by the last neighbour, as the first may stand in the gap before a text
    new = np.flatnonzero((least != _LAST) & (np.diff(least, prepend=_LAST) != 0))
    order = np.lexsort((new, least[new], owner[new]))
    doc, feature = owner[new][order], least[new][order]
    once = np.ones(len(new), bool)
    once[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
    chosen = new[np.sort(order[once])]  # a feature counts where it stands first

    doc, feature = owner[chosen], least[chosen]
    counts = np.bincount(doc, minlength=len(texts))
    n_filters = -(-counts // FEATURES_PER_FILTER)
    first_feature, first_filter = np.cumsum(counts) - counts, np.cumsum(n_filters) - n_filters
    row = first_filter[doc] + (np.arange(len(doc)) - first_feature[doc]) // FEATURES_PER_FILTER
    bits = np.zeros((int(n_filters.sum()), FILTER_BITS), np.uint8)
    spread = mix(feature)
    for k in range(BITS_PER_FEATURE):
        bits[row, ((spread >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
    packed = np.packbits(bits, axis=1).view(np.uint64)
    return [packed[a : a + n] for a, n in zip(first_filter, n_filters, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain of the best match in the other: 0 (no more than chance) to 1. Two empty chains match."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    size_a, size_b = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for row, size in zip(a, size_a, strict=True):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = size * size_b / FILTER_BITS
        total += size * float(np.max((shared - chance) / np.maximum(np.minimum(size, size_b) - chance, 1)).clip(0, 1))
    return total / int(size_a.sum())


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint64).reshape(-1, FILTER_BITS // 64)


def fingerprint_documents(docs: DataFrame, ranks: np.ndarray | None = None) -> DataFrame:
    """Add ``fingerprint`` (text) to all columns of ``docs``; null texts count as empty and have an empty one."""
    ranks = rarity(docs) if ranks is None else ranks
    make = F.arrow_udf(lambda texts: pa.array([as_text(f) for f in digest(texts.to_pylist(), ranks)], pa.string()), T.StringType())
    return docs.withColumn("fingerprint", make("text"))


def with_next(docs: DataFrame) -> DataFrame:
    """Sort ``doc_id`` and ``text`` into ranges so that each range ends with the row that follows it.

    Ranges are partitions; the added last row has ``follows`` set. The first row follows the last.
    Rows without id come first, and rows with equal ids stand by text.
    """
    n = n_partitions(docs.sparkSession)
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn("place", place)
    docs = docs.withColumn("range", range_number(docs, F.col("place"), n))
    firsts = sorted(tuple(r) for r in docs.groupBy("range").agg(F.min("place")).collect())  # a row for each partition
    before = [(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)]
    added = docs.drop("range").join(F.broadcast(docs.sparkSession.createDataFrame(before, "place bigint, range int")), "place")
    added = added.groupBy("place", "doc_id", "range").agg(F.min("text").alias("text"))
    rows = docs.withColumn("follows", F.lit(False)).unionByName(added.withColumn("follows", F.lit(True)))
    return rows.repartitionById(n, "range").sortWithinPartitions("follows", "place", "text").select("doc_id", "text", "follows")


def compare_edits(docs: DataFrame, ranks: np.ndarray | None = None) -> DataFrame:
    """Fingerprint each text, an edited copy, and compare them and the next text.

    The edited copy ends with the start of the next text (by ``doc_id``; the first follows the
    last) in place of its own last quarter. Returns ``doc_id``, ``n_chars``, ``edited`` (text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1).
    """
    ranks = rarity(docs) if ranks is None else ranks
    fields = "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [f.split()[0] for f in fields.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int | None, str, np.ndarray] | None = None
        for batch in blocks(batches, "text"):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            rows = list(zip(ids, texts, digest(texts, ranks), strict=True))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            if len(rows) < 2:
                continue
            edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for (_, a, _), (_, b, _) in zip(rows, rows[1:], strict=False)]
            out = []
            for (doc_id, text, own), (_, _, following), new, changed in zip(rows, rows[1:], edited, digest(edited, ranks), strict=False):
                out.append((doc_id, len(text), new, as_text(own), as_text(changed), likeness(own, changed), likeness(own, following)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return with_next(docs).select("doc_id", "text").mapInArrow(compare, fields)
