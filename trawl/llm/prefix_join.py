"""Candidate pairs of an exact similarity join, found by the rare shingles of each text.

Shingles are ordered by how common they are, rarest first. If two texts are similar
enough, the first shingle that they share stands near the start of both, as what comes
before it is missing from the other text. Only texts that meet in such a prefix become
pairs, so common passages and templates bring none together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shingles are counted in this many bins (2**18). Sharing a bin makes a shingle look commonner; no pair is lost by that.
_BIN_BITS = 18
_SLACK = 1e-6


def unpack(shingles: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit shingles of a text and how often each occurs; counts are left out if all are one."""
    shingle, count = (np.frombuffer(x.as_buffer(), "<u4") for x in (shingles, counts))
    return shingle, count if len(count) else np.ones(len(shingle), np.uint32)


def _bins(shingle: np.ndarray) -> np.ndarray:
    return shingle >> np.uint32(32 - _BIN_BITS)


def _commonness(texts: DataFrame) -> np.ndarray:
    """Texts with a shingle of each bin; the same size for any number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BIN_BITS, np.int64)
        for batch in batches:
            packed = b"".join(batch.column("s").to_pylist())
            total += np.bincount(_bins(np.frombuffer(packed, "<u4")), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["bin", "n"])

    sums = texts.select("s").mapInArrow(count, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << _BIN_BITS, np.int64)
    total[sums.column("bin").to_numpy()] = sums.column("n").to_numpy()
    return total


def _prefixes(texts: DataFrame, threshold: float) -> DataFrame:
    """A row for each shingle in the prefix of each text.

    Shared shingles make up at least ``threshold`` of either text, which bounds the prefix. If no
    shingle of a text repeats, a partner at least as long that has no repeats either must share
    2t / (1 + t) of it; what stands past that shorter prefix is marked ``loose``.
    """
    common = _commonness(texts)
    tight = 2 * threshold / (1 + threshold)
    fields = "key binary, team bigint, n bigint, plain boolean, before bigint, shingle int, loose boolean"

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sizes = [], []
            for s, c in zip(batch.column("s"), batch.column("c"), strict=True):
                shingle, count = unpack(s, c)
                order = np.lexsort((shingle, common[_bins(shingle)]))
                count = count[order].astype(np.int64)
                n = int(count.sum())
                before = np.cumsum(count) - count
                held = int(np.searchsorted(before, (1 - threshold) * n + _SLACK, "right"))
                plain = n == len(shingle)
                before = before[:held]
                loose = before > (1 - tight) * n + _SLACK if plain else np.zeros(held, bool)
                parts.append((np.full(held, n), np.full(held, plain), before, shingle[order[:held]].view(np.int32), loose))
                sizes.append(held)
            if parts:
                owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                columns = [pa.array(np.concatenate(p)) for p in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(owner), batch.column("team").take(owner), *columns], [f.split()[0] for f in fields.split(", ")])

    return texts.select("key", "team", "s", "c").mapInArrow(first_shingles, fields)


def candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of keys of different teams that may be similar; no similar pair is missing.

    ``texts`` has ``key``, ``team`` and the packed shingles ``s`` and counts ``c``.
    """
    held = _prefixes(texts, threshold)
    shorter = held.select(*(F.col(c).alias(f"{c}_x") for c in held.columns))
    # Texts with repeats can't rely on the shorter prefix of their partner, so they also look at the rest of it.
    longer = held.drop("loose").withColumn("loose", F.explode(F.when(F.col("plain"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    shared = F.least(F.col("n_x") - F.col("before_x"), F.col("n") - F.col("before"))
    enough = shared >= threshold / (1 + threshold) * (F.col("n_x") + F.col("n")) - _SLACK
    met = longer.join(shorter.hint("merge"), (
        (F.col("shingle") == F.col("shingle_x")) & (F.col("loose") == F.col("loose_x")) & (F.col("team") != F.col("team_x"))
        & ((F.col("n_x") < F.col("n")) | ((F.col("n_x") == F.col("n")) & (F.col("key_x") < F.col("key"))))
        & (~F.col("plain") | ~F.col("plain_x") | enough)))
    return met.select(F.least("key", "key_x").alias("a"), F.greatest("key", "key_x").alias("b")).distinct()
