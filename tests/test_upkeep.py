"""Outages, index removals and sitemap updates against plain loops and expected rows, over small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from helpers import assert_same, data_dir, duck
from pyspark.sql import functions as F

from trawl.functions.urls import document_id, normalize_url
from trawl.operators import content, discovery, history
from trawl.operators.urlrules import url_filters
from trawl.plans import document_jobs, index_jobs, link_jobs
from trawl.sources.tables import CAPTURES, FETCH_HISTORY, FRONTIER, ROBOTS, URL_RULES
from trawl.streaming import status_stream

T0 = dt.datetime(2024, 1, 1)


def day(n):
    return T0 + dt.timedelta(days=n)


def test_outages_equal_a_replay(spark):
    rng = random.Random(3)
    kinds = ["FETCHED", "ERROR", "FETCH_ERROR", "ERROR", "NEW", "error"]
    rows = [("busy" if rng.random() < 0.6 else rng.choice(["a", "b", "unknown"]), f"u{rng.randrange(5)}", rng.choice(kinds), day(rng.randrange(400)), i) for i in range(1500)]
    want = []
    for host in {r[0] for r in rows} - {"unknown"}:
        run = []
        for _, url, status, ts, seq in [*sorted((r for r in rows if r[0] == host), key=lambda r: r[3:]), (host, None, "FETCHED", None, None)]:
            if status in ("ERROR", "FETCH_ERROR"):
                run.append((url, ts, seq))
            elif status == "FETCHED":
                if len({u for u, _, _ in run}) >= 3:
                    want.append((host, run[0][2], run[0][1], run[-1][1], ts, len(run), len({u for u, _, _ in run})))
                run = []
    got = history.host_outages(spark.createDataFrame(rows, "host string, url string, status string, ts timestamp, seq bigint"))
    assert len(want) > 20 and sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_outages_of_the_stream_equal_sql(spark):
    base = data_dir("sf0.001")
    assert_same(status_stream.host_outages(spark, base), duck(base), status_stream.HOST_OUTAGES_SQL)


def test_removals_name_the_first_reason(spark):
    answers = {
        "http://a/gone": [200, 404], "http://a/back": [200, 410, 200], "http://a/moved": [200, 301], "http://a/same": [200, 304],
        "http://a/busy": [200, 503], "http://a/odd": [200, None], "http://a/never": [404], "http://a/private/x": [200], "http://b/1": [204],
        "http://b/2": [200, 404], " http://a/trim ": [200]}
    rows = [(100 * i + k, url, b"", None, {"company_id": [f"c{k}"]}, status, day(k)) for i, (url, statuses) in enumerate(answers.items()) for k, status in enumerate(statuses)]
    captures = spark.createDataFrame(rows, CAPTURES)
    rules = spark.createDataFrame([(1, True, r"http://a/.*")], URL_RULES)
    robots = spark.createDataFrame([("http://a/robots.txt", "a", "User-agent: *\nDisallow: /private/")], ROBOTS)
    found = index_jobs.removals(captures, rules, robots)
    assert {r.url: r.reason for r in found.collect()} == {
        "http://a/gone": "gone", "http://a/moved": "moved", "http://a/private/x": "robots", "http://b/1": "rules", "http://b/2": "gone"}
    assert found.where(found.document_id != document_id(F.lit("c0"), normalize_url("url"))).count() == 0


def test_w3c_times(spark):
    texts = {
        "2024": T0, "2024-02": dt.datetime(2024, 2, 1), "2024-02-03": dt.datetime(2024, 2, 3), "2024-02-03T04:05Z": dt.datetime(2024, 2, 3, 4, 5),
        "2024-02-03T04:05:06.5+01:00": dt.datetime(2024, 2, 3, 3, 5, 6, 500000), "2024-02-03T04:05": None, "2024-02-30": None, "2024-13": None,
        "yesterday": None, "": None, "2024-2-3": None, "2024-02-03 04:05Z": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("at", discovery.w3c_time("t"))
    assert {r.t: r["at"] for r in found.collect()} == texts


def test_sitemaps_refresh_the_queue(spark):
    def listed(url, lastmod, sitemap="s1", kind="url"):
        return sitemap, kind, url, lastmod

    locs = spark.createDataFrame([
        listed("http://a/new", None), listed("http://a/new", "2024-01-05", "s2"), listed("http://a/changed", "2024-01-02"),
        listed("http://a/changed", "2024-01-09", "s2"), listed("http://a/old", "2024-01-02"), listed("http://a/unfetched", "2024-01-02"),
        listed("http://b/denied", None), listed("ftp://a/x", None), listed("http://a/map.xml", None, kind="sitemap")],
        "sitemap_url string, kind string, loc string, lastmod string")
    frontier = spark.createDataFrame([(u, "FETCHED", day(90), "{}", 0, "a", 1, None) for u in (" http://a/changed", "http://a/old", "http://a/unfetched", "http://a/other")], FRONTIER)
    fetches = spark.createDataFrame([
        (1, "http://a/changed ", day(3), 200, "x"), (2, "http://a/changed", day(20), 500, None), (3, "http://a/old", day(1), 200, "x"),
        (4, "http://a/old", day(5), 304, None), (5, "http://a/unfetched", day(0), None, None)], FETCH_HISTORY)
    accepted = url_filters(spark.createDataFrame([(1, True, r".*//a/.*")], URL_RULES))
    pages = discovery.sitemap_refresh(locs, frontier, fetches, accepted)
    assert {tuple(r) for r in pages.collect()} == {
        ("http://a/new", "add", day(4), None), ("http://a/changed", "refetch", day(8), day(3)), ("http://a/old", "keep", day(1), day(5)),
        ("http://a/unfetched", "keep", day(1), None)}
    queue = {r.url: (r.status, r.nextfetchdate, r.depth) for r in link_jobs.refreshed_queue(frontier, pages, day(30).replace(tzinfo=dt.timezone.utc)).collect()}
    assert queue == {"http://a/new": ("NEW", day(30), 0), " http://a/changed": ("NEW", day(30), 1), "http://a/old": ("FETCHED", day(90), 1),
                     "http://a/unfetched": ("FETCHED", day(90), 1), "http://a/other": ("FETCHED", day(90), 1)}


def test_politeness_compares_with_the_longest_delay(spark):
    urls = ["http://Slow/1", "http://slow/2", "http://slow/3", "http://free/1", "http://quick/1", "http://quick/2"]
    due = spark.createDataFrame([(u, "NEW", T0, "{}", 0, u.split("/")[2], 0, None) for u in urls], FRONTIER)
    robots = spark.createDataFrame([
        ("http://slow/robots.txt", "Slow", "User-agent: friendlybot\nCrawl-delay: 5\nCrawl-delay: 90\nUser-agent: *\nCrawl-delay: 7"),
        ("http://quick/robots.txt", "quick", "User-agent: *\nCrawl-delay: 0.5\nCrawl-delay: soon\nCrawl-delay: -3")], ROBOTS)
    assert {tuple(r) for r in discovery.host_politeness(due, robots).collect()} == {
        ("slow", 3, 1.0, 30.0, True, 2.0, 60.0), ("free", 1, 1.0, None, False, 0.0, 0.0), ("quick", 2, 1.0, 0.5, False, 1.0, 1.0)}


def test_provenance_names_the_sources_that_counted(spark):
    pages = {
        1: '<html lang=" en-US "><head><meta property="og:locale" content="en_GB"><meta name="twitter:language" content="de">'
           '<meta property="article:tag" content=" b "><meta property="article:tag" content="a"><meta property="article:tag" content="b">'
           '<meta property="article:section" content="News"><script type="application/ld+json">{"inLanguage": ["fr", "en", "fr-CA"]}</script></head><body>x</body></html>',
        2: "<html><body>text</body></html>", 3: '<html lang="?"><body>text</body></html>'}
    facts = {1: {"title": ["One", "Two"], "parse.title": [" "], "fetch.statusCode": ["200"]}, 2: {"Content-Type": ["text/html"]}, 3: None}
    parsed = content.page_elements(spark.createDataFrame([(i, facts[i], "UTF-8", html) for i, html in pages.items()],
                                                         "capture_id bigint, metadata map<string,array<string>>, charset string, clean string"))
    detected = spark.createDataFrame([(2, ["en"]), (3, None)], "capture_id bigint, languages array<string>")
    assert {r.capture_id: tuple(r)[1:] for r in document_jobs.provenance_of(parsed, detected).collect()} == {
        1: ("extracted", {"html_lang": ["en-US"], "twitter:language": ["de"], "jsonld": ["Fr", "En"]},
            {"title": "One", "statusCode": "200", "charset": "UTF-8"}, ["News"], ["b", "a"]),
        2: ("detected", {}, {"content_type": "text/html", "charset": "UTF-8"}, None, None), 3: ("none", {}, {"charset": "UTF-8"}, None, None)}
