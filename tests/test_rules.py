"""Column rules on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from trawl.operators.discovery import robots_rules
from trawl.operators.jsonld import items_of_script
from trawl.functions.urls import document_id, normalize_url, resolve_url


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_document_id_example(spark):
    df = spark.createDataFrame([("HTTPS://Example.org:443#x",), ("  http://A.com:80 ",), ("not a url",)], "u string")
    rows = df.select(normalize_url(F.col("u")).alias("n"),
                     document_id(F.lit(None).cast("string"), normalize_url(F.col("u"))).alias("d")).collect()
    assert rows[0]["n"] == "https://example.org/"
    assert rows[0]["d"] == "a39e08426d2162c098715d49d225ef366bb9f093"
    assert rows[1]["n"] == "http://a.com/"
    assert rows[2]["n"] is None and rows[2]["d"] is None


def test_normalizing_twice_changes_nothing(spark):
    df = spark.createDataFrame([("HTTP://X.org:80/a/../b?q=1#f",), ("https://y.com:8443",)], "u string")
    r = df.select(normalize_url(F.col("u")).alias("a"), normalize_url(normalize_url(F.col("u"))).alias("b")).collect()
    assert all(x["a"] == x["b"] for x in r)


def test_rfc3986_reference_resolution(spark):
    base = "http://a/b/c/d;p?q"
    cases = {
        "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
        "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g",
        "../..": "http://a/", "../../../g": "http://a/g", "/./g": "http://a/g", "g.": "http://a/b/c/g.",
        "g;x=1/../y": "http://a/b/c/y", "g:h": "g:h",
    }
    df = spark.createDataFrame([(k,) for k in cases], "ref string")
    got = {r["ref"]: r["t"] for r in df.select("ref", resolve_url(F.lit(base), F.col("ref")).alias("t")).collect()}
    assert got == cases


@pytest.mark.parametrize("script, items", [
    ('{"a":1} x', []), ('["{\\"b\\":2}",{"c":3},null,4]', ['{"c":3}']), ('{"d":4}', ['{"d":4}']), ("junk", []), (None, []),
])
def test_jsonld_items_are_whole_objects(spark, script, items):
    assert one(spark, items_of_script(F.col("v")), script) == items


def test_two_robots_files_of_a_host_keep_all_rules(spark):
    bodies = [("http://a/robots.txt", "a", "User-agent: *\nDisallow: /x"), ("https://a/robots.txt", "a", "User-agent: *\nDisallow: /y")]
    rules = robots_rules(spark.createDataFrame(bodies, "url string, host string, body string"))
    assert {r.value for r in rules.collect()} == {"/x", "/y"}
