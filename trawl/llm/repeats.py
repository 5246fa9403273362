"""Remove byte strings of 200 or more bytes that occur more than once in a corpus.

A suffix array would put the starts of equal strings next to each other. This
operator brings them together by hashing instead, and looks at few of them. In
each window of 200 bytes, the 40-byte string with the least hash is its anchor.
Equal windows have equal anchors, and neighbouring windows mostly share one. So
the text falls into spans, each the windows of one anchor:

1. A span that occurs again as a whole is repeated. This settles nearly all.
2. A span whose anchor alone occurs again is cut into blocks of eight windows,
   which are compared in the same way: by what all eight have in common, and as
   a whole.
3. What is then left are the ends of repeated passages, where single windows
   are compared.

Every comparison is a count of 128-bit keys, which Spark adds up within each
task first, so a passage that millions of texts share needs no more than one
row from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.textbytes import RollingHash, blocks, buffers, least_in_window
from trawl.session import cut

SIZE = 200
ANCHOR = 40
BLOCK = 8

_FIRST, _SECOND = RollingHash(seed=11), RollingHash(seed=12)
_SPANS = "part bigint, whole bigint, text_key bigint, start bigint, anchor bigint, n bigint"


def _span_rows(part: np.ndarray, whole: np.ndarray, key: np.ndarray, start: np.ndarray, anchor: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [part.view(np.int64), whole.view(np.int64), key, start, anchor, n]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _SPANS.split(", ")])


def _runs(of: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal values among the used ones."""
    if not len(of):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = (of[1:] != of[:-1]) | ~use[1:] | ~use[:-1]
    return np.flatnonzero(use & np.append(True, change)), np.flatnonzero(use & np.append(change, True))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of every text of 200 bytes or more: ``part`` stands for the anchor, ``whole`` for all bytes of the span."""
    for batch in blocks(batches, "text", 1 << 21):
        data, at = buffers(batch.column("text"))
        if len(data) < SIZE:
            continue
        prefix = _FIRST.prefix(data)
        hashes = _FIRST.windows(prefix, ANCHOR)
        place = np.arange(len(hashes), dtype=np.uint64)
        bits = np.uint64(int(len(hashes)).bit_length())
        least = least_in_window((hashes >> bits << bits) | place, SIZE - ANCHOR + 1)  # the first of equal hashes
        anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        start = np.arange(len(anchor))
        text = np.searchsorted(at, start, side="right") - 1
        first, last = _runs(anchor, start + SIZE <= at[text + 1])
        own = text[first]
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        yield _span_rows(hashes[anchor[first]], _SECOND.ranges(_SECOND.prefix(data), first, last + SIZE), keys[own],
                         first - at[own], anchor[first] - first, last - first + 1)


def _marked(spans: DataFrame, name: str) -> DataFrame:
    """The spans that occur again as a whole (``times`` over 1) or may do so in part (``open``)."""
    wholes = cut(spans.groupBy("part", "whole").agg(F.count("*").alias("times")), name + "-wholes")
    parts = wholes.groupBy("part").agg(F.count("*").alias("wholes"), F.min("times").alias("least")).where("wholes > 1 AND least = 1")
    opened = wholes.join(parts.select("part", F.lit(True).alias("open")), "part", "left").where("times > 1 OR open")
    return cut(spans.join(opened, ["part", "whole"]), name)


def _one_of_each(marked: DataFrame) -> DataFrame:
    """One place for each different span that is open."""
    place = F.min(F.struct("text_key", "start", "anchor", "n")).alias("place")
    return marked.where("open").groupBy("part", "whole").agg(place).select("place.*")


def _hash_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Cut spans, given with their ``bytes``, into blocks of ``size`` windows, aligned to the anchor."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "bytes", 1 << 19):
            data, at = buffers(batch.column("bytes"))
            key, start, anchor, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("text_key", "start", "anchor", "n"))
            row = np.repeat(np.arange(len(n)), n)
            window = np.arange(len(row)) - (np.cumsum(n) - n)[row]
            block = (window - anchor[row]) // size  # counted from the anchor, so that equal windows are in like blocks
            first, last = _runs(block + row * 4096, np.ones(len(row), bool))
            row, begin, end = row[first], window[first], window[last]
            common = block[first] * size + anchor[row] + size - 1  # the last window of a full block starts here
            one, two = _FIRST.prefix(data), _SECOND.prefix(data)
            base = at[row]
            part = _FIRST.ranges(one, base + common, base + common - size + 1 + SIZE)
            whole = _SECOND.ranges(two, base + begin, base + end + SIZE)
            yield _span_rows(part, whole, key[row], start[row] + begin, anchor[row] - begin, end - begin + 1)

    return pieces.select("text_key", "start", "anchor", "n", "bytes").mapInArrow(emit, _SPANS)


def _slice(data: str, start: str, n: str):
    return F.expr(f"substring({data}, CAST({start} + 1 AS int), CAST({n} + {SIZE - 1} AS int))")


def repeated_places(texts: DataFrame) -> DataFrame:
    """``text_key``, ``start`` and ``end`` of byte ranges whose every 200-byte string occurs elsewhere too.

    ``texts`` has ``text`` and ``text_key``, which is equal for equal texts. Equal texts count as often as they occur.
    """
    spans = _marked(texts.select("text_key", "text").mapInArrow(_spans, _SPANS), "repeat-spans")
    pieces = texts.join(_one_of_each(spans), "text_key").select(
        "text_key", "start", "anchor", "n", _slice("CAST(text AS binary)", "start", "n").alias("bytes"))
    pieces = cut(pieces.dropDuplicates(["text_key", "start"]), "repeat-pieces")
    few = _marked(_hash_pieces(pieces, BLOCK), "repeat-blocks")

    around = pieces.select("text_key", (F.col("start") + F.col("anchor")).alias("at"), F.col("start").alias("from"), "bytes")
    left = _one_of_each(few).withColumn("at", F.col("start") + F.col("anchor")).join(around, ["text_key", "at"])
    left = left.select("text_key", "start", "anchor", "n", _slice("bytes", "start - from", "n").alias("bytes"))
    single = _marked(_hash_pieces(left, 1), "repeat-windows")

    again = [level.where("times > 1").select("text_key", "start", (F.col("start") + F.col("n") + SIZE - 1).alias("end")) for level in (spans, few, single)]
    return again[0].union(again[1]).union(again[2])


def remove_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Remove each byte of ``text`` that is part of a 200-byte string which also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; strings may overlap and may be in one text, but never span two. Returns
    the columns ``keep``, then ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (binary: the remaining bytes). Equal texts of 200 bytes or more lose everything, the
    first one too. Shorter, null and empty texts stay as they are.
    """
    keyed = docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    places = repeated_places(keyed).groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("places"))
    found = keyed.join(places, "text_key", "left").select(
        "row", F.col("text").cast("binary").alias("text"), F.col("places.start").alias("starts"), F.col("places.end").alias("ends"))
    kind = found.select("row.*").schema
    names = [*keep, "n_bytes", "n_removed", "n_spans", "kept"]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kind] + ["n_bytes bigint", "n_removed bigint", "n_spans bigint", "kept binary"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            out = []
            for text, starts, ends in zip(*(batch.column(c) for c in ("text", "starts", "ends")), strict=True):
                text = text.as_py()
                if not starts.is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                starts, ends = starts.values.to_numpy(), np.maximum.accumulate(ends.values.to_numpy())
                apart = np.append(True, starts[1:] > ends[:-1])
                starts, ends = starts[apart], ends[np.append(np.flatnonzero(apart)[1:] - 1, len(ends) - 1)]
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True))
                out.append((len(text), len(text) - len(kept), len(starts), kept))
            rows = batch.column("row")
            columns = [rows.field(i) for i in range(len(keep))]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns += [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return found.mapInArrow(remove, fields)
