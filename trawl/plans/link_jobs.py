"""URL hygiene and discovery jobs: rules, domains, links, sitemaps and robots.txt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.text import strip_ws
from trawl.operators import discovery as dv
from trawl.operators import urlrules as ur
from trawl.operators.content import admitted_pages, page_elements
from trawl.operators.frontier import DEFAULT_NOW, due_urls, seed_frontier, ts_lit
from trawl.plans.frontier_jobs import publish_frontier, publish_side
from trawl.session import cut, tune
from trawl.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    tune(spark)
    return read_table(spark, base, name)


def rewrite_urls(spark: SparkSession, base: str) -> DataFrame:
    return ur.rewrite_urls(_t(spark, base, "frontier"), _t(spark, base, "rewrite_rules"))


def filter_url_shape(spark: SparkSession, base: str) -> DataFrame:
    return ur.filter_url_shape(_t(spark, base, "frontier"))


def filter_url_rules(spark: SparkSession, base: str) -> DataFrame:
    return ur.filter_url_rules(_t(spark, base, "frontier"), _t(spark, base, "url_rules"))


def url_domains(spark: SparkSession, base: str) -> DataFrame:
    return ur.url_domains(_t(spark, base, "frontier"), _t(spark, base, "domain_suffixes"))


def page_links(spark: SparkSession, base: str, cap: int = 200) -> DataFrame:
    """The first ``cap`` followable links of every captured page within the size limit."""
    pages = admitted_pages(_t(spark, base, "captures"))
    return dv.outlinks(page_elements(pages), cap)


def all_links(captures: DataFrame) -> DataFrame:
    """All followable links of the pages among some captures, whatever a page's length."""
    return dv.outlinks(page_elements(admitted_pages(captures, limited=False)), cap=None)


def outlinks(spark: SparkSession, base: str) -> DataFrame:
    return page_links(spark, base)


def link_indegree(spark: SparkSession, base: str) -> DataFrame:
    return dv.link_indegree(all_links(_t(spark, base, "captures")))


def host_link_graph(spark: SparkSession, base: str) -> DataFrame:
    return dv.host_link_graph(page_links(spark, base))


def filter_scope(spark: SparkSession, base: str) -> DataFrame:
    tagged = ur.filter_scope(page_links(spark, base), _t(spark, base, "domain_suffixes"))
    return tagged.select("capture_id", "position", "dst_url", "same_host", "same_domain")


def redirect_targets(spark: SparkSession, base: str) -> DataFrame:
    return dv.redirect_targets(_t(spark, base, "captures"))


def sitemap_urls(spark: SparkSession, base: str) -> DataFrame:
    """Page and child-sitemap urls listed by sitemap files; unparseable files are quarantined."""
    rows, bad = dv.sitemap_urls(_t(spark, base, "sitemaps"))
    publish_side(spark, bad, "sitemap_urls", "quarantine")
    return rows


def sitemap_coverage(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = dv.sitemap_urls(_t(spark, base, "sitemaps"))
    return dv.sitemap_coverage(rows, _t(spark, base, "frontier"))


def refreshed_queue(frontier: DataFrame, pages: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The queue with the pages to 'add' as new seeds and those to 'refetch' due now; all other rows stay as they are."""
    again = pages.where("action = 'refetch'").select(F.col("url").alias("_page"))
    due = F.col("_page").isNotNull()
    queue = frontier.join(again, strip_ws("url") == F.col("_page"), "left").withColumns({
        "status": F.when(due, "NEW").otherwise(F.col("status")), "nextfetchdate": F.when(due, ts_lit(now)).otherwise(F.col("nextfetchdate"))})
    added = pages.where("action = 'add'").select("url", F.lit(None).cast("string").alias("company_id"), ts_lit(now).alias("submitted_at"))
    return seed_frontier(queue.drop("_page"), added, now)[0]


def sitemap_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring the queue in line with the sitemaps: add newly listed pages, fetch those again that changed, and write the whole queue.

    Unparseable sitemap files are quarantined.
    """
    listed, frontier = sitemap_urls(spark, base), _t(spark, base, "frontier")
    accepted = ur.url_filters(_t(spark, base, "url_rules"))
    pages = cut(dv.sitemap_refresh(listed, frontier, _t(spark, base, "fetch_history"), accepted), "sitemap-pages")
    publish_frontier(spark, refreshed_queue(frontier, pages), "sitemap_refresh")
    return pages


def robots_rules(spark: SparkSession, base: str) -> DataFrame:
    return dv.robots_rules(_t(spark, base, "robots"))


def apply_robots(spark: SparkSession, base: str) -> DataFrame:
    return dv.apply_robots(_t(spark, base, "frontier"), _t(spark, base, "robots")).select(
        "url", "host", "allowed", "matched")


def robots_blocked_due(spark: SparkSession, base: str) -> DataFrame:
    return dv.robots_blocked_due(due_urls(_t(spark, base, "frontier")), _t(spark, base, "robots"))


def host_politeness_report(spark: SparkSession, base: str) -> DataFrame:
    """Hosts with due urls, and whether one request a second is faster than their robots files ask for."""
    return dv.host_politeness(due_urls(_t(spark, base, "frontier")), _t(spark, base, "robots"))


def expand_frontier(spark: SparkSession, base: str, max_depth: int = 2) -> DataFrame:
    """Minimum crawl depth of every url reachable from the depth-0 frontier within ``max_depth``."""
    accepted = ur.url_filters(_t(spark, base, "url_rules"))
    links = page_links(spark, base).select("src_url", "dst_url")
    return dv.expand_frontier(_t(spark, base, "frontier"), links, accepted, max_depth)


FILTER_URL_SHAPE_SQL = """
WITH p AS (
  SELECT url,
         CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]+')
              THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1)
              ELSE regexp_extract(url, '^([^?#]*)', 1) END AS path
  FROM frontier),
segs AS (
  SELECT url, max(n) AS worst FROM (
    SELECT url, s, count(*) AS n FROM (SELECT url, unnest(string_split(path, '/')) AS s FROM p)
    WHERE s <> '' GROUP BY url, s) GROUP BY url)
SELECT p.url,
       NOT (length(p.url) > 2048 OR coalesce(worst, 0) > 3) AS accepted,
       CASE WHEN length(p.url) > 2048 THEN 'too_long'
            WHEN coalesce(worst, 0) > 3 THEN 'repeated_segment' END AS reason
FROM p LEFT JOIN segs ON p.url = segs.url
"""


def url_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Frontier urls that are variants of one canonical url.

    canonical = the rewrite rules applied to the normalised url (scheme and
    host case, default ports, empty path, fragment). One row per (canonical,
    url) for canonical urls with at least two stored variants; the variant
    count is a partial aggregate joined back, so a large group is never
    gathered into one row or task.
    """
    frontier = _t(spark, base, "frontier")
    rules = _t(spark, base, "rewrite_rules")
    canon = ur.canonical_urls(frontier, rules)
    counts = canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") >= 2)
    return canon.join(counts, "canonical").select("canonical", "url", "variants")



URL_DOMAINS_SQL = """
WITH h AS (
  SELECT url,
         CASE WHEN regexp_matches(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]+') THEN
           nullif(rtrim(regexp_extract(lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)),
                                       '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1), '.'), '') END AS host
  FROM (SELECT url, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS u FROM frontier)),
m AS (
  SELECT h.url, h.host, arg_max(lower(s.suffix), length(s.suffix)) AS suffix
  FROM h LEFT JOIN domain_suffixes s
    ON h.host = lower(s.suffix) OR suffix(h.host, '.' || lower(s.suffix))
  GROUP BY h.url, h.host)
SELECT url, host, suffix,
       CASE WHEN suffix IS NOT NULL AND length(host) > length(suffix) THEN
         regexp_extract(host, '([^.]+\\.' || replace(suffix, '.', '\\.') || ')$', 1) END AS domain
FROM m
"""
