"""Near-duplicates among many texts on one template, against comparing all pairs. The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trawl.llm import near_duplicates as module
from trawl.llm.near_duplicates import near_duplicates, shingles, similarity
from trawl.llm.ordering import prepare
from trawl.llm.prefix_join import candidates


def templated(n: int, repeats: bool) -> list[str]:
    """Texts that share most words, with a few fields of their own, so that similarities lie around the threshold."""
    rng = random.Random(7)
    template = [f"w{i}" for i in range(150)] + (["again"] * 12 if repeats else [])
    bodies, texts = [], []
    for i in range(n):
        words = list(rng.choice(bodies) if i % 3 == 2 else template)
        for at in rng.sample(range(len(template)), rng.randint(1, 5)):
            words[at] = f"x{rng.randint(0, 10**6)}"
        bodies.append(words)
        texts.append(" ".join(words[rng.randint(0, 9):]))
    return texts


def near_pairs(texts: list[str]) -> set[tuple[int, int]]:
    text, shingle, count = shingles(pa.array(texts))
    at = np.searchsorted(text, np.arange(len(texts) + 1))
    parts = [(shingle[i:j], count[i:j]) for i, j in zip(at, at[1:], strict=False)]
    return {(i, j) for j in range(len(texts)) for i in range(j) if similarity(*parts[i], *parts[j]) >= 0.8}


def test_crowded_buckets_lose_no_link(spark):
    prepare(spark)
    texts = templated(240, repeats=False) + [t + " z z z z z z" for t in templated(60, repeats=True)]
    group = list(range(len(texts)))
    for i, j in near_pairs(texts):
        group = [group[i] if g == group[j] else g for g in group]
    least = {g: group.index(g) for g in group}
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: least[g] for i, g in enumerate(group)}


def test_prefixes_meet_for_every_near_pair(spark):
    """Repeated shingles, whole texts twice over and different lengths among them."""
    prepare(spark)
    texts = templated(60, repeats=False) + templated(60, repeats=True)
    texts += [f"{t} {t}" for t in texts[:10]] + ["one two three"]
    text, shingle, count = shingles(pa.array(texts))
    at = np.searchsorted(text, np.arange(len(texts) + 1))
    rows = []
    for n, (i, j) in enumerate(zip(at, at[1:], strict=False)):
        short = (shingle[i:j] >> np.uint64(32)).astype("<u4")
        rows.append((n, n, bytearray(short.tobytes()), bytearray(b"" if (count[i:j] == 1).all() else count[i:j].astype("<u4").tobytes())))
    packed = spark.createDataFrame(rows, "n int, team bigint, s binary, c binary").withColumn("key", F.encode(F.lpad(F.col("n").cast("string"), 4, "0"), "utf-8"))
    found = {(int(bytes(r.a)), int(bytes(r.b))) for r in candidates(packed, 0.8).collect()}
    near = near_pairs(texts)
    assert near and near <= found
    assert len(found) < len(texts) * (len(texts) - 1) / 2


def test_texts_that_are_not_needed_are_left_out_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(module, "cut", lambda df, name: df)
    docs = spark.range(60).select("id", F.concat(F.lit("text "), "id").alias("text")).withColumn("key", module._key(F.col("text")))
    wanted = docs.where("id % 7 = 0").select("key")
    packed = module._packed(docs, wanted)
    assert "Join" not in packed._jdf.queryExecution().optimizedPlan().toString()
    assert {bytes(r.key) for r in packed.collect()} == {bytes(r.key) for r in wanted.collect()}
