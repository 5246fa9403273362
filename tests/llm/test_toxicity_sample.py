"""Training on a bounded sample, with texts made up for the tests."""

from __future__ import annotations

import numpy as np

from trawl.llm import toxicity
from trawl.llm.ordering import prepare


def test_sample_keeps_true_share_and_bound(spark, monkeypatch):
    prepare(spark)
    rows = [(f"t{i}", int(i % 10 == 0)) for i in range(2000)] + [("copy", 0)] * 1800 + [("copy", 1)] * 200
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, label int")
    sizes, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda text, term, labels: sizes.append(len(labels)) or fit(text, term, labels))
    for most in (100, 2000):
        model = toxicity.train(docs.drop("label"), docs, max_rows=most)
        none = model.scores(np.zeros(0, np.int64), np.zeros(0, np.int64), 1)[0]
        assert 0.05 < none < 0.17
    assert sizes == [200, 2002]
