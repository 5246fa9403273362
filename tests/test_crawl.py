"""Crawls over small made-up sites, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trawl.plans.crawl_jobs import Responses, crawl, crawl_round_of
from trawl.sources.tables import CAPTURES, DIAL_PLAN, FRONTIER, LANG_SAMPLES, RENDERED, SITEMAPS, URL_RULES

NOW = dt.datetime(2024, 1, 31)


def capture(i, url, links=(), status=200, location=None, hour=0):
    body = "<html><body><p>x</p>" + "".join(f'<a href="{link}">y</a>' for link in links) + "</body></html>"
    metadata = {"Content-Type": ["text/html"]} | ({"Location": [location]} if location else {})
    return (i, url, body.encode(), None, metadata, status, dt.datetime(2024, 1, 1, hour))


@pytest.fixture(scope="module")
def site():
    rng = random.Random(4)
    url = "http://a.example/{}".format
    captures = [capture(i, url(i), [rng.choice((f"/{rng.randrange(90)}", url(rng.randrange(90)), "/blocked/1")) for _ in range(rng.randrange(5))],
                        rng.choice((200, 200, 200, 301, 404, None)), rng.choice((None, f"/{rng.randrange(90)}#top")), rng.randrange(3)) for i in range(70)]
    captures += [capture(100, url("hub"), ["/many"], hour=20), capture(101, url("many"), [f"/m{k}" for k in range(400)], hour=1)]
    captures += [capture(102, url("m7"), ["/deep"]), capture(103, url("loop"), ["/loop", "/1"])]
    frontier = [(url(i), rng.choice(("NEW", "NEW", "DISCOVERED", "FETCHED")), rng.choice((None, NOW, NOW + dt.timedelta(1))), None, 0, None, rng.choice((None, 0, 1, 2)), None) for i in range(25)]
    frontier += [(f" {url(60)} ", "FETCHED", None, None, 0, None, 0, None), (url("loop"), "NEW", None, None, 0, None, 1, None), (url("hub"), "NEW", None, None, 0, None, 0, None), ("", "NEW", None, None, 0, None, 0, None)]
    return captures, frontier


def plain_crawl(captures, frontier, max_depth=2):
    from urllib.parse import urljoin

    current = {}
    for c in sorted(captures, key=lambda c: (c[6], c[0])):
        current[c[1]] = c
    queue = {f[0]: [f[1], f[6], None, f[2] is None or f[2] <= NOW] for f in frontier}
    number = 0
    while due := [u for u, (status, _, _, ready) in queue.items() if status in ("NEW", "DISCOVERED") and ready and u.strip()]:
        number += 1
        found = {}
        for u in due:
            c, depth = current.get(u), queue[u][1] or 0
            code = (c[5] or 0) if c else 0
            status, links = "ERROR", []
            if 200 <= code < 300:
                status, links = "FETCHED", [p.split('"')[0] for p in c[2].decode().split('href="')[1:]]
            elif 300 <= code < 400:
                status, links = "REDIRECT", c[4].get("Location", [])
            for link in links:
                target = urljoin(u, link)
                if "/blocked/" not in target:
                    found[target] = min(found.get(target, 99), depth + 1)
            queue[u][0], queue[u][2] = status, number
        known = {u.strip() for u in queue}
        queue |= {u: ["NEW", d, None, True] for u, d in found.items() if u not in known and d <= max_depth}
    return sorted((u, s, d, n) for u, (s, d, n, _) in queue.items())


def test_crawl_equals_a_plain_loop(spark, site, tmp_path):
    captures, frontier = spark.createDataFrame(site[0], CAPTURES), spark.createDataFrame(site[1], FRONTIER)
    responses = Responses.of(captures, lambda url: ~url.contains("/blocked/"))
    store = crawl(frontier, responses, str(tmp_path / "run"))
    found = sorted(tuple(r) for r in store.read().select("url", "status", "depth", "round").collect())
    want = plain_crawl(*site)
    assert sorted(map(str, found)) == sorted(map(str, want))
    assert len(store.versions()) > 2 and sum(r[0].startswith("http://a.example/m") for r in found) > 300
    again = crawl(frontier, responses, str(tmp_path / "run"))  # nothing is left to do
    assert again.versions() == store.versions()
    assert store.read().where(F.col("depth") > 2).isEmpty()


def test_round_carries_depth_follows_redirects_and_indexes_every_fetched_page(spark, tmp_path):
    url, text = "http://a.example/{}".format, "a sentence that is long enough to be the main text of a page"
    body = f"<html lang='en'><body><p>{text}</p><a href='/two'>y</a><a href='/known'>y</a></body></html>".encode()
    captures = [(1, url("one"), body, None, {}, 200, NOW), (2, url("short"), b"<p>few words</p>", None, {}, 200, NOW),
                capture(3, url("moved"), status=301, location="/new#x"), capture(4, url("deep"), ["/deeper"]), capture(5, url("gone"), status=404)]
    queued = [(url(u), "NEW", None, None, 0, None, depth, None) for u, depth in (("one", None), ("short", 0), ("moved", 1), ("deep", 2), ("gone", 0))]
    queued.append((f" {url('known')}", "FETCHED", None, None, 0, None, 0, None))
    sitemap = f"<urlset><url><loc>{url('listed')}</loc></url></urlset>"
    for name, rows, schema in (("rendered", [], RENDERED), ("sitemaps", [(url("map"), "a.example", sitemap)], SITEMAPS), ("dial_plan", [("DE", "49", "0", 6, 12)], DIAL_PLAN),
                               ("url_rules", [(1, True, ".*")], URL_RULES), ("lang_samples", [(1, "en", "some words to learn from"), (2, "de", "ein paar andere")], LANG_SAMPLES)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    done = crawl_round_of(spark, str(tmp_path), spark.createDataFrame(queued, FRONTIER), spark.createDataFrame(captures, CAPTURES))
    found = {r.url.strip().rsplit("/", 1)[1]: (r.status, r.depth) for r in done["frontier"].collect()}
    assert found == {"one": ("FETCHED", None), "short": ("FETCHED", 0), "moved": ("REDIRECT", 1), "deep": ("FETCHED", 2), "gone": ("ERROR", 0),
                     "known": ("FETCHED", 0), "two": ("NEW", 1), "new#x": ("NEW", 2), "listed": ("NEW", 1)}
    index = {r.url: (r.text, "fallback" in r.extraction_metadata) for r in done["documents"].collect()}
    assert index == {url("one"): (text, False), url("short"): ("<p>few words</p>", True), url("deep"): (index[url("deep")][0], True)}
