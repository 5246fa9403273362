"""Verdicts on languages with few documents, on texts made up for the tests."""

from __future__ import annotations

import random

from trawl.llm.ordering import prepare
from trawl.llm.quality import judge_quality


def test_rare_languages_are_not_judged_by_others(spark):
    prepare(spark)
    english = "the of and to in is that was for it with house river green walking".split()
    russian = "и в не на что он как это по но река дом зелёный идёт город вечер".split()

    def text(words: list[str], seed: int) -> str:
        return " ".join(random.Random(seed).choices(words, k=80))

    rows = [(i, text(english, i % 50), "en") for i in range(30_000)] + [(-i, text(russian, i), "ru") for i in range(1, 26)]
    rows += [(-100, text(russian, 100), "few"), (-101, text(russian, 101), None), (-102, "A#%$ B&*<> " * 40, "ru"), (-103, "да", "few")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string"), keep=["doc_id"]).where("row.doc_id < 0")
    found = {r.row.doc_id: r for r in judged.collect()}
    assert all(found[-i].kept and found[-i].common_distance < 0.3 for i in range(1, 26))
    assert found[-100].kept and found[-101].kept and found[-100].common_distance is None
    assert not found[-102].kept and not found[-103].kept
