"""Final addresses and broken links of a small made-up site."""

from __future__ import annotations

import datetime as dt

from trawl.plans import graph_jobs
from trawl.sources.tables import CAPTURES


def test_addresses_and_broken_links(spark, tmp_path):
    url = "http://a.example/{}".format

    def capture(i, page, status=200, body="", day=1, **metadata):
        return (i, page, f"<html>{body}</html>".encode(), None, {k: [v] for k, v in metadata.items()}, status, dt.datetime(2024, 1, day))

    captures = [capture(1, url("old"), 301, Location="/new#top"), capture(2, url("new"), body="<head><link rel='canonical' href='main'></head>"),
                capture(3, url("main"), body="<a href='/gone#x'>1</a><a href='/gone'>2</a><a href='/back'>3</a><a href='/never'>4</a>"),
                capture(4, url("gone"), 200), capture(5, url("gone"), 404, day=2), capture(6, url("back"), 500), capture(7, url("back") + "#f", 200, day=2),
                capture(8, url("x"), 302, Location="/y"), capture(9, url("y"), 302, Location="/x"), capture(10, url("blank"), 302, Location=" ")]
    spark.createDataFrame(captures, CAPTURES).write.parquet(str(tmp_path / "captures.parquet"))
    found = {r.url: (r.final_url, r.hops, r.cyclic) for r in graph_jobs.canonical_urls(spark, str(tmp_path)).collect()}
    itself = {url(p): (url(p), 0, False) for p in ("main", "gone", "back", "blank")}
    assert found == itself | {url("old"): (url("main"), 2, False), url("new"): (url("main"), 1, False), url("x"): (url("x"), 0, True), url("y"): (url("x"), 0, True)}
    broken = [tuple(r) for r in graph_jobs.broken_links(spark, str(tmp_path)).collect()]
    assert broken == [(url("main"), url("gone"), 404, 2)]
