"""Costly column values appear once in the plan: a condition on a value must not compute it a second time."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.functions.urls import host_of
from trawl.operators import content as C

PAGES = T.StructType([T.StructField("html", T.StringType()), T.StructField("page", C.PAGE_SCHEMA)])


def times(df, call: str) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count(call)


def pages(spark, html=None, anchors=()):
    page = {f: None for f in C.PAGE_SCHEMA.fieldNames()} | {"anchors": list(anchors)}
    # read as an RDD, so that the plan keeps the expressions instead of their results
    return spark.createDataFrame(spark.sparkContext.parallelize([(html, page)], 1), PAGES)


def test_body_text(spark):
    assert times(pages(spark).select(C.body_text_col().alias("text")), "regexp_replace(") == 1


def test_host(spark):
    urls = spark.range(1).select(F.concat(F.lit("http://A:80/"), "id").alias("url"))
    assert times(urls.select(host_of("url", unknown="unknown").alias("host")), "lower(") == 1


def test_host_takes_one_search(spark):
    odd = ["HTTP://me:x@A.de:80/b@c", "http://[::1]:8/", " ftp://a?b\n", "http://a/#b\nc", "//a", "http://@/", None]
    hosts = spark.createDataFrame(spark.sparkContext.parallelize([(u,) for u in odd], 1), "url string").select(host_of("url").alias("host"))
    assert times(hosts, "regexp_extract(") == 1
    assert [r.host for r in hosts.collect()] == ["a.de", "[::1]", "a", None, None, None, None]
