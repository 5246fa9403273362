"""Document assembly on small captures built here (hosts, names and texts are made up)."""

import datetime as dt

from trawl.operators import content as C
from trawl.plans import document_jobs as dj
from trawl.plans import page_jobs as pj
from trawl.sources.tables import CAPTURES, RENDERED

T0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
HTML = {"Content-Type": ["text/html; charset=UTF-8"]}


def caps(spark, rows):
    return spark.createDataFrame(
        [(i, u, h.encode("utf-8"), t, m, code, T0) for i, (u, h, t, m, code) in enumerate(rows, start=1)], CAPTURES)


def test_main_text_gate_at_fifty_characters(spark):
    short = "x" * 49
    enough = "y" * 50
    cap = caps(spark, [("http://a.example/1", f"<body><article><p>{short}</p></article></body>", None, HTML, 200),
                       ("http://a.example/2", f"<body><article><p>{enough}</p></article></body>", None, HTML, 200)])
    pages = C.page_elements(C.admitted_pages(cap))
    got = {r["capture_id"] for r in pj.main_content_of(pages).collect()}
    assert got == {2}


def test_long_declared_description_is_not_shortened(spark):
    desc = " ".join(["word"] * 60)
    cap = caps(spark, [("http://a.example/", f'<head><meta name="description" content="{desc}"></head><body><p>x</p></body>',
                        None, HTML, 200)])
    pages = C.page_elements(C.admitted_pages(cap))
    r = pj.descriptions_of(spark, pages).first()
    assert (r["description"], r["source"], r["length"]) == (desc, "meta:description", len(desc))


def test_outcomes_fall_back_and_never_drop_a_page(spark, tmp_path):
    long_text = "<body><p>" + "z" * 80 + "</p></body>"
    cap = caps(spark, [("http://a.example/ok", long_text, None, HTML, 200),
                       ("http://a.example/nc", long_text, "hi", HTML, 204),
                       ("http://a.example/empty", "", None, HTML, 200),
                       ("http://a.example/none", long_text, None, HTML, None)])
    base = str(tmp_path / "tables")
    cap.write.parquet(f"{base}/captures.parquet")
    got = {r["url"]: (r["method"], r["reason"], r["text"]) for r in dj.page_outcomes(spark, base).collect()}
    assert got["http://a.example/ok"] == ("direct", None, "z" * 80)
    assert got["http://a.example/nc"] == ("fallback", "http_204", "hi")
    assert got["http://a.example/empty"] == ("fallback", "empty_html", "")
    assert got["http://a.example/none"][:2] == ("fallback", "http_none")


def test_rendered_page_wins_only_when_rendering_succeeded(spark):
    dec = spark.createDataFrame([(1, "http://a.example/", "<p>fetched</p>"), (2, "http://b.example/", "<p>fetched</p>")],
                                "capture_id long, url string, html string")
    rendered = spark.createDataFrame([
        ("http://a.example/", "<p>old</p>", (200, {}, "text/html"), 1),
        ("http://a.example/", "<p>new</p>", (200, {}, "text/html"), 2),
        ("http://b.example/", None, (504, {}, None), 3)], RENDERED)
    got = {r["capture_id"]: (r["method"], r["html"]) for r in dj.prefer_rendered_of(dec, rendered).collect()}
    assert got == {1: ("rendered", "<p>new</p>"), 2: ("direct", "<p>fetched</p>")}


def test_merge_keeps_existing_values(spark, tmp_path):
    body = "<html lang='de'><head><title>B</title><meta name='keywords' content='spark, storm'></head><body><p>" + "w " * 40 + "</p></body></html>"
    given = dict(HTML, **{"parse.title": ["A", " "], "parse.keywords": [" "], "depth": ["1"], "seo_description": ["", "mine", "more"]})
    cap = caps(spark, [("http://a.example/", body, None, given, 200), ("http://a.example/2", body, None, HTML, 200),
                       ("not a url", "", None, dict(HTML, document_id=[" "], languages=[]), 200)])
    base = str(tmp_path / "tables")
    cap.write.parquet(f"{base}/captures.parquet")
    m = {r.capture_id: r.metadata for r in dj.merge_enrichment(spark, base).collect()}
    first, second, third = (m[i] for i in sorted(m))
    document_id = first.pop("document_id")
    assert len(document_id[0]) == 40
    assert first == given | {"parse.keywords": ["spark", "storm"], "languages": ["De"], "company_id": ["http://a.example/"]}
    assert second["parse.title"] == ["B"] and "title" not in second
    assert third == dict(HTML, document_id=[" "], languages=[], company_id=["not a url"])


def test_bulk_lines_pair_action_and_document(spark):
    import json

    docs = spark.createDataFrame([("http://a.example/", "id1", "T")], "url string, document_id string, title string")
    lines = [json.loads(r["value"]) for r in dj.bulk_lines(docs).collect()]
    assert lines == [{"index": {"_index": "content", "_id": "id1"}},
                     {"url": "http://a.example/", "document_id": "id1", "title": "T"}]
