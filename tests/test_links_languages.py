"""Link, robots, sitemap and language jobs on small inputs built here and on the test tables."""

from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck
from trawl.operators import discovery as dv
from trawl.operators import urlrules as ur
from trawl.plans import link_jobs, page_jobs
from trawl.sources.tables import FRONTIER, ROBOTS, SITEMAPS, read_table


def test_url_jobs_equal_sql(spark):
    for sf in ("sf0.01", "odd"):
        base = data_dir(sf)
        con = duck(base)
        assert_same(link_jobs.filter_url_shape(spark, base), con, link_jobs.FILTER_URL_SHAPE_SQL)
        assert_same(link_jobs.url_domains(spark, base), con, link_jobs.URL_DOMAINS_SQL)
        assert_same(page_jobs.document_ids(spark, base), con, page_jobs.DOCUMENT_IDS_SQL)


def test_url_rules_first_match_and_full_match(spark):
    rules = spark.createDataFrame([(1, False, r".*\.pdf"), (2, False, r".*/feed.*"), (3, True, ".*")],
                                  "position int, allow boolean, pattern string")
    urls = spark.createDataFrame([("/a.pdf?x=1",), ("/feedback",), ("/about",), (" /b.pdf ",)], "url string")
    got = {r["url"]: (r["allowed"], r["rule_position"]) for r in ur.filter_url_rules(urls, rules).collect()}
    assert got == {"/a.pdf?x=1": (True, 3), "/feedback": (False, 2), "/about": (True, 3), " /b.pdf ": (False, 1)}


def test_domains_longest_suffix(spark):
    sfx = spark.createDataFrame([("uk", "country"), ("co.uk", "second_level"), ("com", "generic")], "suffix string, kind string")
    urls = spark.createDataFrame([("http://Shop.Example.CO.UK.:8080/x",), ("http://co.uk/",), ("nope",)], "url string")
    got = {r["url"]: (r["host"], r["suffix"], r["domain"]) for r in ur.url_domains(urls, sfx).collect()}
    assert got["http://Shop.Example.CO.UK.:8080/x"] == ("shop.example.co.uk", "co.uk", "example.co.uk")
    assert got["http://co.uk/"] == ("co.uk", "co.uk", None)
    assert got["nope"] == (None, None, None)


def test_robots_longest_match_and_agent_choice(spark):
    # a made-up robots file with CRLF line ends, comments and two groups
    body = ("User-agent: *\r\nDisallow: /\r\n\r\nUser-agent: FriendlyBot\r\nUser-agent: other\r\n"
            "Disallow: /private # hidden\r\nAllow: /private/ok$\r\nDisallow: /*.pdf$\r\nDisallow:\r\n"
            "Crawl-delay: 45\r\nSitemap: http://a.example/s.xml\r\n")
    robots = spark.createDataFrame([("http://a.example/robots.txt", "a.example", body)], ROBOTS)
    rules = dv.robots_rules(robots)
    kinds = sorted(((r["agent"], r["kind"], r["value"]) for r in rules.collect()), key=repr)
    assert ("friendlybot", "crawl-delay", "30") in kinds and (None, "sitemap", "http://a.example/s.xml") in kinds
    assert not any(k == "disallow" and v == "" for _, k, v in kinds)
    f = spark.createDataFrame([(u, "NEW", None, None, 0, None, 0, None) for u in (
        "http://a.example/private/x", "http://a.example/private/ok", "http://a.example/private/ok2",
        "http://a.example/doc.pdf", "http://a.example/", "http://b.example/private")], FRONTIER)
    got = {r["url"]: (r["allowed"], r["matched"]) for r in dv.apply_robots(f, robots).collect()}
    assert got["http://a.example/private/x"] == (False, "/private")
    assert got["http://a.example/private/ok"] == (True, "/private/ok$")
    assert got["http://a.example/private/ok2"] == (False, "/private")
    assert got["http://a.example/doc.pdf"] == (False, "/*.pdf$")
    assert got["http://a.example/"] == (True, None)
    assert got["http://b.example/private"] == (True, None)


def test_sitemaps_parse_and_quarantine(spark):
    # made-up sitemap files; the third one is cut short on purpose
    sm = spark.createDataFrame([
        ("http://a.example/s1.xml", "a.example",
         '<?xml version="1.0"?><urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"><url><loc> http://a.example/x?a=1&amp;b=2\n'
         '</loc><lastmod>2024-01-02</lastmod></url><url><loc><![CDATA[http://a.example/y]]></loc></url><url><loc></loc></url></urlset>'),
        ("http://a.example/s2.xml", "a.example",
         '<sm:sitemapindex xmlns:sm="http://www.sitemaps.org/schemas/sitemap/0.9"><sm:sitemap><sm:loc>http://a.example/s1.xml</sm:loc></sm:sitemap></sm:sitemapindex>'),
        ("http://a.example/s3.xml", "a.example", "<urlset><url><loc>http://a.example/cut"),
    ], SITEMAPS)
    rows, bad = dv.sitemap_urls(sm)
    got = sorted((r["kind"], r["loc"], r["lastmod"]) for r in rows.collect())
    assert got == [("sitemap", "http://a.example/s1.xml", None), ("url", "http://a.example/x?a=1&b=2", "2024-01-02"),
                   ("url", "http://a.example/y", None)]
    assert [r["sitemap_url"] for r in bad.collect()] == ["http://a.example/s3.xml"]


def test_expand_frontier_terminates_on_a_cycle(spark):
    f = spark.createDataFrame([("http://a/0", "NEW", None, None, 0, "a", 0, None)], FRONTIER)
    links = spark.createDataFrame([("http://a/0", "http://a/1"), ("http://a/1", "http://a/0"), ("http://a/1", "http://a/2"),
                                   ("http://a/2", "http://a/3"), ("http://a/0", "http://a/x.pdf")],
                                  "src_url string, dst_url string")
    rules = spark.createDataFrame([(1, False, r".*\.pdf"), (2, True, ".*")], "position int, allow boolean, pattern string")
    got = {r["url"]: r["depth"] for r in dv.expand_frontier(f, links, ur.url_filters(rules), 2).collect()}
    assert got == {"http://a/0": 0, "http://a/1": 1, "http://a/2": 2}


def test_url_duplicates_match_a_brute_force_grouping(spark):
    base = data_dir("odd")
    got = {(r["canonical"], r["url"], r["variants"]) for r in link_jobs.url_duplicates(spark, base).collect()}
    canon = ur.canonical_urls(read_table(spark, base, "frontier"), read_table(spark, base, "rewrite_rules"))
    groups = {}
    for r in canon.collect():
        groups.setdefault(r["canonical"], []).append(r["url"])
    want = {(c, u, len(us)) for c, us in groups.items() if len(us) >= 2 for u in us}
    assert got == want


def test_canonical_url_examples(spark):
    rules = spark.createDataFrame([
        (1, "(?i);jsessionid=[^?#&]*", ""), (2, "#.*$", ""), (3, r"\?&", "?"), (4, "&{2,}", "&"),
        (5, "[?&]+$", ""), (6, r"(?i)([?&])(utm_[a-z]+|fbclid|gclid)=[^&#]*&?", "$1"), (7, "(?<!:)/{2,}", "/")],
        "position int, pattern string, replacement string")
    urls = spark.createDataFrame([("https://e.com/p;jsessionid=AB?x=1",), ("HTTPS://E.com:443/p?x=1",),
                                  ("https://e.com//p?utm_source=a&x=1",)], "url string")
    got = {r["url"]: r["canonical"] for r in ur.canonical_urls(urls, rules).collect()}
    assert set(got.values()) == {"https://e.com/p?x=1"}
