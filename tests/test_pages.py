"""Page operators on small captures built here (all hosts, names and numbers are made up)."""

import datetime as dt
from trawl.operators import content as C
from trawl.plans import page_jobs as pj
from trawl.sources.tables import CAPTURES

T0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def captures(spark, pages):
    rows = []
    for i, (url, html, meta) in enumerate(pages, start=1):
        body = html if isinstance(html, bytes) else html.encode("utf-8")
        rows.append((i, url, body, None, meta or {"Content-Type": ["text/html; charset=UTF-8"]}, 200, T0))
    return spark.createDataFrame(rows, CAPTURES)


def parsed(spark, pages, keep_html=True):
    return C.page_elements(C.admitted_pages(captures(spark, pages), keep=("url",), keep_html=keep_html))


def test_admission_reasons(spark):
    cap = captures(spark, [
        ("http://a.example/1", "", None),
        ("http://a.example/2", "%PDF-1.4", {"Content-Type": ["application/pdf"]}),
        ("http://a.example/3", "plain words only", {"Content-Type": ["text/html"]}),
        ("http://a.example/4", "<p>x\u0000y</p>", {"Content-Type": ["text/html"]}),
    ])
    dec = C.decode_bodies(cap.withColumn("content_type", C.first_meta("Content-Type")), keep=("content_type",))
    got = {r["capture_id"]: (r["reason"], r["clean"]) for r in C.admit_pages(dec).collect()}
    assert got[1][0] == "empty_html"
    assert got[2][0] == "non_html_content"
    assert got[3][0] == "content_not_html_like"
    assert got[4] == (None, "<p>xy</p>")


def test_declared_charset_is_used(spark):
    body = "<p>café</p>".encode("cp1252")
    cap = captures(spark, [("http://a.example/", body, {"Content-Type": ["text/html; charset=windows-1252"]}),
                           ("http://b.example/", b"<p>\xff</p>", {"Content-Encoding": ["gzip"]})])
    got = {r["capture_id"]: r for r in C.decode_bodies(cap).collect()}
    assert (got[1]["charset"], got[1]["html"], got[1]["invalid"]) == ("windows-1252", "<p>café</p>", False)
    assert got[2]["charset"] == "UTF-8" and got[2]["invalid"] and "�" in got[2]["html"]


def test_generated_descriptions_equal_the_summaries(spark):
    from helpers import data_dir

    base = data_dir("sf0.01")
    generated = {r.capture_id: r.description for r in pj.page_descriptions(spark, base).where("source = 'generated'").collect()}
    summaries = {r.capture_id: r.summary for r in pj.summarize_pages(spark, base).collect()}
    assert len(generated) > 50 and generated == {i: summaries[i] for i in generated}


def test_long_pages_are_read_whole(spark, tmp_path):


    body = "<html><body>" + "".join(f"<p>paragraph {i} of a very long page</p>" for i in range(40_000)) + "<p>the end of it</p></body></html>"
    assert len(body) > 1_500_000
    spark.createDataFrame([(1, "http://a/", body.encode(), None, {}, 200, dt.datetime(2024, 1, 1))], CAPTURES).write.parquet(str(tmp_path / "captures.parquet"))
    assert pj.main_content(spark, str(tmp_path)).first().text.endswith("the end of it")
    assert pj.body_text(spark, str(tmp_path)).count() == 0  # this job keeps the size limit
