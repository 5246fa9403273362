"""Frontier jobs over a folder of crawl tables.

Each job takes ``(spark, base)`` where ``base`` holds ``<table>.parquet``
locations, reads what it needs with the declared schemas and returns the
result DataFrame. Jobs that change the frontier publish the new frontier as
a snapshot under the session's checkpoint folder and return it read back
from there (the written table also cuts the lineage).

SQL constants beside the jobs state the same results in plain SQL over the
same tables (views named like the tables); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import frontier as fr
from trawl.session import job_dir, tune
from trawl.sources.snapshots import SnapshotStore
from trawl.sources.tables import FRONTIER, read_table

NOW_SQL = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"


def _frontier(spark: SparkSession, base: str) -> DataFrame:
    tune(spark)
    return read_table(spark, base, "frontier")


def publish_frontier(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a new frontier snapshot and return it read back."""
    store = SnapshotStore(spark, f"{job_dir(spark, name)}/frontier")
    store.publish(df.select(*fr.FRONTIER_COLUMNS))
    return store.read(FRONTIER)


def publish_side(spark: SparkSession, df: DataFrame, name: str, what: str) -> str:
    """Write a side table (such as quarantined rows) of one job run; returns its path."""
    store = SnapshotStore(spark, f"{job_dir(spark, name)}/{what}")
    return store.publish(df)


def load_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Usable frontier rows; rows with a blank url are quarantined."""
    good, bad = fr.load_frontier(_frontier(spark, base))
    publish_side(spark, bad, "load_frontier", "quarantine")
    return good


def due_urls(spark: SparkSession, base: str) -> DataFrame:
    return fr.due_urls(_frontier(spark, base)).select("url", "status", "nextfetchdate", "host", "depth")


DUE_URLS_SQL = f"""
SELECT url, status, nextfetchdate, host, depth FROM frontier
WHERE status IN ('NEW', 'DISCOVERED')
  AND (nextfetchdate IS NULL OR nextfetchdate <= {NOW_SQL})
  AND NOT regexp_matches(url, '^\\s*$')
"""


def due_urls_recrawl(spark: SparkSession, base: str) -> DataFrame:
    return fr.due_urls(_frontier(spark, base), recrawl=True).select(
        "url", "status", "nextfetchdate", "host", "depth")


DUE_URLS_RECRAWL_SQL = f"""
SELECT url, status, nextfetchdate, host, depth FROM frontier
WHERE status IN ('NEW', 'DISCOVERED', 'FETCHED', 'ERROR')
  AND (nextfetchdate IS NULL OR nextfetchdate <= {NOW_SQL})
  AND NOT regexp_matches(url, '^\\s*$')
"""


def claim_batch(spark: SparkSession, base: str, n: int = 80) -> DataFrame:
    """Claim the next ``n`` due urls; publishes the frontier with them FETCHING."""
    batch, new = fr.claim_batch(_frontier(spark, base), n=n)
    publish_frontier(spark, new, "claim_batch")
    return batch


CLAIM_BATCH_SQL = f"""
SELECT url, CAST(row_number() OVER (ORDER BY nextfetchdate ASC NULLS FIRST, url) AS INTEGER) AS claim_rank,
       nextfetchdate, host, depth
FROM frontier
WHERE status IN ('NEW', 'DISCOVERED')
  AND (nextfetchdate IS NULL OR nextfetchdate <= {NOW_SQL})
  AND NOT regexp_matches(url, '^\\s*$')
ORDER BY nextfetchdate ASC NULLS FIRST, url
LIMIT 80
"""


def complete_batch(spark: SparkSession, base: str) -> DataFrame:
    new = fr.complete_batch(_frontier(spark, base), read_table(spark, base, "captures"))
    return publish_frontier(spark, new, "complete_batch")


def expire_claims(spark: SparkSession, base: str) -> DataFrame:
    return publish_frontier(spark, fr.expire_claims(_frontier(spark, base)), "expire_claims")


EXPIRE_CLAIMS_SQL = f"""
SELECT url,
       CASE WHEN expired THEN 'ERROR' ELSE status END AS status,
       nextfetchdate, metadata, bucket, host, depth,
       CASE WHEN expired THEN NULL ELSE claimed_at END AS claimed_at
FROM (SELECT *, (status = 'FETCHING' AND (claimed_at IS NULL
        OR claimed_at < {NOW_SQL} - INTERVAL 300 SECOND)) AS expired FROM frontier)
"""


def frontier_summary(spark: SparkSession, base: str) -> DataFrame:
    return fr.frontier_summary(_frontier(spark, base))


FRONTIER_SUMMARY_SQL = """
SELECT status, false AS is_total, count(*) AS url_count FROM frontier GROUP BY status
UNION ALL
SELECT NULL, true, count(*) FROM frontier
"""


def host_fetch_plan(spark: SparkSession, base: str) -> DataFrame:
    return fr.host_fetch_plan(fr.due_urls(_frontier(spark, base)))


_PLAN_HOST_SQL = """coalesce(host,
    nullif(CASE WHEN regexp_matches(trim(url, ' \t\n\r'), '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]+')
      THEN regexp_extract(lower(regexp_extract(trim(url, ' \t\n\r'), '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)),
                          '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1) END, ''),
    'unknown')"""

HOST_FETCH_PLAN_SQL = f"""
SELECT url, host, slot, {NOW_SQL} + slot * INTERVAL 1 SECOND AS not_before FROM (
  SELECT url, h AS host,
         CAST(row_number() OVER (PARTITION BY h ORDER BY nextfetchdate ASC NULLS FIRST, url) - 1 AS INTEGER) AS slot
  FROM (SELECT *, {_PLAN_HOST_SQL} AS h FROM frontier
        WHERE status IN ('NEW', 'DISCOVERED')
          AND (nextfetchdate IS NULL OR nextfetchdate <= {NOW_SQL})
          AND NOT regexp_matches(url, '^\\s*$')))
WHERE slot < 50
"""


def frontier_host_profile(spark: SparkSession, base: str) -> DataFrame:
    return fr.frontier_host_profile(_frontier(spark, base))


FRONTIER_HOST_PROFILE_SQL = f"""
SELECT h AS host, count(*) AS urls, count(*) FILTER (WHERE due) AS due,
       count(*) FILTER (WHERE status = 'FETCHED') AS fetched,
       count(*) FILTER (WHERE status IN ('ERROR', 'FETCH_ERROR')) AS errors,
       min(nextfetchdate) FILTER (WHERE due) AS oldest_due, max(depth) AS max_depth
FROM (SELECT *, {_PLAN_HOST_SQL} AS h,
        (status IN ('NEW', 'DISCOVERED') AND (nextfetchdate IS NULL OR nextfetchdate <= {NOW_SQL})
         AND NOT regexp_matches(url, '^\\s*$')) AS due FROM frontier)
GROUP BY h
"""


def frontier_depth_profile(spark: SparkSession, base: str) -> DataFrame:
    return fr.frontier_depth_profile(_frontier(spark, base))


FRONTIER_DEPTH_PROFILE_SQL = "SELECT depth, status, count(*) AS url_count FROM frontier GROUP BY depth, status"


def filter_depth(spark: SparkSession, base: str, max_depth: int = 2) -> DataFrame:
    return fr.filter_depth(_frontier(spark, base), max_depth).select("url", "depth")


FILTER_DEPTH_SQL = "SELECT url, depth FROM frontier WHERE coalesce(depth, 0) <= 2"


def seed_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Add valid seeds; invalid seeds are quarantined; publishes the new frontier."""
    new, bad = fr.seed_frontier(_frontier(spark, base), read_table(spark, base, "seeds"))
    publish_side(spark, bad, "seed_frontier", "quarantine")
    return publish_frontier(spark, new, "seed_frontier")


def resolve_captures(spark: SparkSession, base: str) -> DataFrame:
    return fr.resolve_captures(_frontier(spark, base), read_table(spark, base, "captures"))


RESOLVE_CAPTURES_SQL = """
WITH fetching AS (SELECT url FROM frontier WHERE status = 'FETCHING'),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.url ORDER BY fetched_at DESC, capture_id DESC) AS rn
  FROM captures c JOIN fetching f ON c.url = f.url)
SELECT f.url, r.capture_id, r.http_status,
       CASE WHEN r.http_status BETWEEN 200 AND 299 THEN 'FETCHED'
            WHEN r.http_status BETWEEN 300 AND 399 THEN 'REDIRECT' ELSE 'ERROR' END AS outcome,
       CASE WHEN r.content IS NULL THEN NULL ELSE r.content END AS body,
       octet_length(r.content) > 5242880 AS truncated
FROM fetching f LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON f.url = r.url
"""


def capture_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per url with two or more captures: captures, distinct bodies, and body changes between
    consecutive fetches (a recrawl-frequency signal). Body identity is the SHA-1 of the raw bytes."""
    cap = read_table(spark, base, "captures").select("url", "capture_id", "fetched_at",
                                                     F.sha1("content").alias("h"))
    return fr.capture_changes(cap)


CAPTURE_CHANGES_SQL = """
WITH c AS (
  SELECT url, capture_id, fetched_at, sha1(content) AS h,
         lag(sha1(content)) OVER (PARTITION BY url ORDER BY fetched_at, capture_id) AS prev
  FROM captures)
SELECT url, count(*) AS captures, count(DISTINCT h) AS bodies,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> h) AS changes,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM c GROUP BY url HAVING count(*) >= 2
"""


LOAD_FRONTIER_SQL = """
SELECT url, status, nextfetchdate, metadata, bucket, host, depth, claimed_at FROM frontier
WHERE NOT regexp_matches(url, '^\\s*$')
"""

COMPLETE_BATCH_SQL = f"""
WITH newest AS (
  SELECT url, arg_max(http_status, (fetched_at, capture_id)) AS code FROM captures GROUP BY url)
SELECT f.url,
       CASE WHEN f.status = 'FETCHING' AND n.code BETWEEN 200 AND 299 THEN 'FETCHED'
            WHEN f.status = 'FETCHING' THEN 'ERROR' ELSE f.status END AS status,
       CASE WHEN f.status = 'FETCHING' AND n.code BETWEEN 200 AND 299 THEN {NOW_SQL} + INTERVAL 5 MINUTE
            ELSE f.nextfetchdate END AS nextfetchdate,
       f.metadata, f.bucket, f.host, f.depth,
       CASE WHEN f.status = 'FETCHING' THEN NULL ELSE f.claimed_at END AS claimed_at
FROM frontier f LEFT JOIN newest n ON f.url = n.url
"""


SEED_FRONTIER_SQL = f"""
WITH s AS (
  SELECT regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS u, company_id, submitted_at FROM seeds),
valid AS (
  SELECT u, arg_min(company_id, (submitted_at, company_id)) FILTER (WHERE company_id IS NOT NULL) AS company_id
  FROM s WHERE regexp_matches(u, '^(?i)https?://(?:[^@/?#]*@)?[^:/?#@\\s]+') GROUP BY u),
fresh AS (
  SELECT * FROM valid
  WHERE u NOT IN (SELECT regexp_replace(url, '^\\s+|\\s+$', '', 'g') FROM frontier))
SELECT url, status, nextfetchdate, metadata, bucket, host, depth, claimed_at FROM frontier
UNION ALL
SELECT u, 'NEW', {NOW_SQL},
       '{{"company_id":' || coalesce(to_json(company_id)::VARCHAR, 'null') || '}}',
       0,
       regexp_extract(lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)),
                      '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1),
       0, NULL
FROM fresh
"""
