"""Pages with long runs of characters, and memory of the parse step; all texts are made up."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import types as T

from trawl.operators import content
from trawl.sources.tables import CAPTURES


def test_few_parsed_pages_are_held_at_once():
    class Pages:
        schema = T.StructType([T.StructField("capture_id", T.LongType()), T.StructField("clean", T.StringType())])

        def mapInArrow(self, parse, schema):
            return parse

    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(30)), "clean": ["<p>text</p>"] * 30})
    parsed = list(content.page_elements(Pages())([batch]))
    assert max(b.num_rows for b in parsed) <= 8 and [i for b in parsed for i in b.column(0).to_pylist()] == list(range(30))


def test_pages_are_decoded_once(spark, capsys):
    captures = spark.createDataFrame([(1, "http://a/", b"<p>x</p>", None, {}, 200, None)], CAPTURES)
    pages = content.admitted_pages(captures)
    assert pages.first().clean == "<p>x</p>"
    pages.explain()
    assert capsys.readouterr().out.count("decode_batch(") == 1
