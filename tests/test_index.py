"""Index updates with small made-up pages."""

from __future__ import annotations

import datetime as dt

import pytest

from trawl.plans.index_jobs import page_documents, update_index
from trawl.sources.snapshots import SnapshotStore
from trawl.sources.tables import CAPTURES

LONG = "a sentence that is long enough to count as the text of a page"


def capture(i, url, body, **metadata):
    metadata = {k.replace("_", "."): v for k, v in metadata.items()} | {"Content-Type": ["text/html"]}
    return (i, url, body.encode(), None, metadata, 200, dt.datetime(2024, 1, 1))


@pytest.fixture()
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "index"))


def test_update_replaces_only_what_changed(spark, store):
    def page(title, text):
        return f"<html><head><title>{title}</title></head><body><p>{text}</p></body></html>"

    def actions(*captures):
        changes = update_index(store, page_documents(spark.createDataFrame(captures, CAPTURES)))
        return {r.url: (r.action, r.title, r.text, r.method, r.reason) for r in changes.collect()}

    first = [capture(1, "http://a/1", page("One", LONG)), capture(2, "http://a/2", page("Two", LONG), parse_title=[" ", " Given "]),
             capture(3, "http://a/3", page("Short", "few words"))]
    short = page("Short", "few words")
    assert actions(*first) == {"http://a/1": ("insert", "One", LONG, "direct", None), "http://a/2": ("insert", "Given", LONG, "direct", None),
                               "http://a/3": ("insert", "Short", short, "fallback", "too_short_or_empty")}
    assert {a for a, *_ in actions(*first).values()} == {"unchanged"} and store.versions() == [0, 1]
    later = [capture(4, "http://a/1", page("One", LONG)), capture(5, "http://a/3", page("Short", LONG)), capture(6, "http://a/4", "plain words")]
    assert {u: a for u, (a, *_) in actions(*later).items()} == {"http://a/1": "unchanged", "http://a/3": "update", "http://a/4": "insert"}
    index = {r.url: (r.text, r.reason) for r in store.read().collect()}
    assert index == {"http://a/1": (LONG, None), "http://a/2": (LONG, None), "http://a/3": (LONG, None), "http://a/4": ("plain words", "content_not_html_like")}


def test_fields_come_from_the_mapping(spark, store):
    docs = page_documents(spark.createDataFrame([capture(1, "http://a/1", f"<p>{LONG}</p>", parse_author=["Ann", "Bo"])], CAPTURES))
    update_index(store, docs, {"body": "text", "author": "parse.author", "missing": "parse.none"})
    assert [r.asDict() for r in store.read().collect()] == [{"url": "http://a/1", "body": LONG, "author": "Ann", "missing": None}]
