"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their first letters, so that inflected forms share weight.
Besides a weight for each term, the model learns a short vector for it; the
product of two terms' vectors is the weight of their meeting in one text. An
insult next to the name of a group can so count for more than both alone.

Training reads a bounded sample of labelled rows; scoring reads every text whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.llm.textbytes import RollingHash, blocks, buffers, words
from trawl.session import cut

N_TERMS = 1 << 20
N_FACTORS = 4
#: Labelled texts that the model is fitted on: at most so many of each label.
MAX_TRAINING_ROWS = 10_000
PREFIXES = (4, 5, 6)
#: A term counts if the likelihood ratio statistic of its bond with the label reaches this. Chance rarely does.
LEAST_BOND = 12.0
EPOCHS = 15
BATCH = 64
RATE = 0.2
DECAY = 1e-4

_HASH = RollingHash(seed=3, fold_case=True)


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text: text numbers (ascending) and terms (0 to ``N_TERMS``)."""
    data, at = buffers(texts)
    starts, ends, text = words(data, at)
    prefix = _HASH.prefix(data)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # prefixes are counted in characters
    begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    edge = np.isin(data, np.frombuffer(b".,;:!?\"'()[]{}*#&%$", np.uint8))
    for _ in range(3):  # punctuation around a word isn't part of it
        ends = ends - ((ends > starts + 1) & edge[ends - 1])
        starts = starts + ((ends > starts + 1) & edge[starts])
    found = [_HASH.ranges(prefix, starts, ends)]
    owners = [text]
    for n in PREFIXES:
        long = letters[ends] - letters[starts] > n
        cut_at = begins[letters[starts[long]] + n]
        found.append(_HASH.ranges(prefix, starts[long], cut_at) + np.uint64(n))
        owners.append(text[long])
    key = np.unique(np.concatenate(owners) * N_TERMS + (np.concatenate(found) % np.uint64(N_TERMS)).astype(np.int64))
    return key // N_TERMS, key % N_TERMS


@dataclass
class FactorizationMachine:
    """bias + sum of term weights + sum over pairs of terms of the product of their vectors."""

    bias: float
    known: np.ndarray  # whether a term counts
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Log odds of label 1 for ``n`` texts."""
        counts = self.known[term]
        text, term = text[counts], term[counts]
        total = self.bias + np.bincount(text, self.weights[term], n)
        for f in range(self.factors.shape[1]):
            v = self.factors[term, f]
            total += (np.bincount(text, v, n) ** 2 - np.bincount(text, v * v, n)) / 2
        return total

    def scores(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(text, term, n).clip(-30, 30)))


def bonds(text: np.ndarray, term: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Likelihood ratio statistic of each term's texts against the label."""
    n, ones = len(labels), labels.sum()
    has, both = np.bincount(term, minlength=N_TERMS), np.bincount(term, labels[text], N_TERMS)
    total = np.zeros(N_TERMS)
    for seen, expected in ((both, has * ones / n), (has - both, has * (n - ones) / n),
                           (ones - both, (n - has) * ones / n), (n - has - ones + both, (n - has) * (n - ones) / n)):
        total += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return total


def fit(text: np.ndarray, term: np.ndarray, labels: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """Minimise the logistic loss by AdaGrad over small batches. Without both labels, every score is near their mean."""
    rng = np.random.default_rng(seed)
    share = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    known = bonds(text, term, labels) >= LEAST_BOND if len(labels) else np.zeros(N_TERMS, bool)
    model = FactorizationMachine(float(np.log(share / (1 - share))), known, np.zeros(N_TERMS, np.float32),
                                 rng.normal(0, 0.01, (N_TERMS, N_FACTORS)).astype(np.float32))
    text, term = text[known[term]], term[known[term]]
    slope_w, slope_v = np.full(N_TERMS, 1.0, np.float32), np.full((N_TERMS, N_FACTORS), 1.0, np.float32)
    bounds = np.searchsorted(text, np.arange(len(labels) + 1))
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), BATCH):
            rows = order[lo : lo + BATCH]
            terms = [term[bounds[r] : bounds[r + 1]] for r in rows]
            own, term_of = np.repeat(np.arange(len(rows)), [len(t) for t in terms]), np.concatenate(terms)
            error = model.scores(own, term_of, len(rows)) - labels[rows]
            model.bias -= RATE * float(error.mean())
            distinct, at = np.unique(term_of, return_inverse=True)
            slope = np.bincount(at, error[own], len(distinct)) + DECAY * model.weights[distinct]
            slope_w[distinct] += slope * slope
            v = model.factors[term_of]
            for f in range(N_FACTORS):
                others = np.bincount(own, v[:, f], len(rows))[own] - v[:, f]
                bend = np.bincount(at, error[own] * others, len(distinct)) + DECAY * model.factors[distinct, f]
                slope_v[distinct, f] += bend * bend
                model.factors[distinct, f] -= RATE * bend / np.sqrt(slope_v[distinct, f])
            model.weights[distinct] -= RATE * slope / np.sqrt(slope_w[distinct])
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on the ``text`` of ``docs`` and its ``label`` (0 or 1) in ``labels``, joined by ``doc_id``; null labels are left out.

    Of each label, the ``max_rows`` distinct texts that hash lowest are used, so a rerun takes the same. They are chosen by
    hashes; only texts of the sample move. The bias is then shifted from the sample's share of label 1 to that of all
    distinct texts. The tasks hash the terms; the driver gets those of the sample alone.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IS NOT NULL")
    places = docs.select("doc_id", F.xxhash64("text").alias("place")).join(labels, "doc_id")
    places = cut(places.groupBy("label", "place").agg(F.min("doc_id").alias("doc_id")), "toxicity-labelled")
    sample = [places.where(F.col("label") == label).orderBy("place").limit(max_rows) for label in (0, 1)]
    sample = cut(sample[0].union(sample[1]), "toxicity-sample")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, term = hashed_terms(batch.column("text"))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            found = [term[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), pa.array(found, pa.binary())], ["place", "label", "terms"])

    # At most twice max_rows ids are broadcast. An id that several texts share stands for the one that was chosen.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("place")).join(F.broadcast(sample), ["doc_id", "place"])
    found = texts.select("place", "label", "text").mapInArrow(terms, "place bigint, label int, terms binary")
    found = found.groupBy("place", "label").agg(F.first("terms").alias("terms"))
    rows = sorted((r["place"], r["label"], bytes(r["terms"])) for r in found.toLocalIterator())
    found = [np.frombuffer(r[2], "<u4") for r in rows]
    text = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    term = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int64)
    model = fit(text, term, np.array([r[1] for r in rows], np.float64))
    total = {r["label"]: r["count"] for r in places.groupBy("label").count().collect()}
    used = Counter(r[1] for r in rows)
    if used[0] and used[1]:
        model.bias += float(np.log(total[1] / total[0]) - np.log(used[1] / used[0]))
    return model


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score`` (0 to 1) to all columns of ``docs``, from ``text`` alone; a null or empty text gets the score of no terms."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # 21 MB, whatever the corpus

    def of(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = []
        for part in blocks(iter([batch]), "text"):
            text, term = hashed_terms(part.column("text"))
            parts.append(shipped.value.scores(text, term, part.num_rows))
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("score", F.arrow_udf(of, T.DoubleType())("text"))
