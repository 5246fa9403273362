"""Spelling variants against a brute-force version, on words made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest

from trawl.llm import spelling
from trawl.llm.ordering import prepare


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts: list) -> set[tuple]:
    found = collections.Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    words = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    rows, form = [], {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        form[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        rows.append((w, n, len(others)))
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, n, k, form[w], words.get(form[w]), root(w)) for w, n, k in rows}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcÀéÿ÷") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    chain = ["letters"] * 700 + ["lettters"] * 130 + ["letttters"] * 26 + ["lettttters"] * 5  # each the form of the next
    out = [rng.choice(words) for _ in range(3000)]
    for w in rng.choices(words, k=900):  # one edit
        i, kind = rng.randrange(len(w)), rng.randrange(3)
        out += [w[:i] + ("" if kind == 0 else rng.choice("abÀ")) + w[i + (kind < 2) :]] * rng.choice((1, 5))
    out += chain + ["LETTERS", "ÀÉcdef", "àécdef", "short", "aaaaaa", "aaaaaaa"] * 6 + ["y" * 3000] * 5 + ["y" * 3001] * 40
    rng.shuffle(out)
    return [" ".join(out[i : i + 70]) for i in range(0, len(out), 70)] + [None, "", "1234 ... 数据", "a×b-", "x", "x"]


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 100])
def test_spellings_equal_brute_force(spark, texts, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    docs = prepare(spark).createDataFrame([(t, "n", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.group_spellings(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {tuple(r) for r in found} == brute_force(texts) and len(found) == len({r.word for r in found})


def test_no_words(spark):
    assert not spelling.group_spellings(spark.createDataFrame([], "text string")).count()
    assert not spelling.group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).count()
