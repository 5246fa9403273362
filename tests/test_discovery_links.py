"""A crawl round follows every link of a page."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trawl.plans import crawl_jobs
from trawl.operators.discovery import outlinks


def test_links_beyond_the_cap(spark, monkeypatch):
    page = spark.range(1).select(
        F.lit(1).alias("capture_id"), F.lit("http://a.example/").alias("url"),
        F.struct(F.transform(F.sequence(F.lit(1), F.lit(450)), lambda i: F.concat(F.lit("/p"), i.cast("string"))).alias("anchors")).alias("page"))
    assert outlinks(page).count() == 200 and outlinks(page, cap=None).count() == 450
    caps = []

    class Asked(Exception):
        pass

    def asked(pages, cap=200):
        caps.append(cap)
        raise Asked

    monkeypatch.setattr(crawl_jobs.dv, "outlinks", asked)
    try:
        crawl_jobs.crawl_round(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    except Asked:
        pass
    assert caps == [None]
