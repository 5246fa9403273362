"""Status-event jobs: normalisation, the frontier upsert, and stream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trawl.operators import status as st
from trawl.plans.frontier_jobs import publish_frontier, publish_side
from trawl.session import job_dir, tune
from trawl.sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    tune(spark)
    good, _ = st.normalize_status_events(read_table(spark, base, "status_events"))
    return good


def normalize_status_events(spark: SparkSession, base: str) -> DataFrame:
    """Clean events (one per seq); events without status or url are quarantined."""
    tune(spark)
    good, bad = st.normalize_status_events(read_table(spark, base, "status_events"))
    publish_side(spark, bad, "normalize_status_events", "quarantine")
    return good


# Normalised events in SQL: one row per seq, mapped status, host or 'unknown'.
NORMALIZED_EVENTS_SQL = """
SELECT seq, url,
       CASE status WHEN 'DISCOVERED' THEN 'NEW' WHEN 'REDIRECTION' THEN 'REDIRECT' ELSE status END AS status,
       CASE WHEN regexp_matches(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]+')
             AND regexp_extract(lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)),
                                '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1) <> ''
            THEN regexp_extract(lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)),
                                '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1)
            ELSE 'unknown' END AS host,
       ts, stage
FROM (SELECT DISTINCT ON (seq) *, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS u FROM status_events)
WHERE status IS NOT NULL AND NOT regexp_matches(url, '^\\s*$')
"""

NORMALIZE_STATUS_EVENTS_SQL = NORMALIZED_EVENTS_SQL


def apply_status_events(spark: SparkSession, base: str) -> DataFrame:
    """Upsert all events into the frontier and publish the new snapshot; quarantine events without status or url.

    The upsert gives the same result however often an event is delivered, so repeats are not removed first.
    """
    tune(spark)
    good, bad = st.normalize_status_events(read_table(spark, base, "status_events"), dedupe=False)
    publish_side(spark, bad.dropDuplicates(["seq"]), "apply_status_events", "quarantine")
    new = st.apply_status_events(read_table(spark, base, "frontier"), good)
    return publish_frontier(spark, new, "apply_status_events")


APPLY_STATUS_EVENTS_SQL = f"""
WITH ev AS ({NORMALIZED_EVENTS_SQL}),
agg AS (
  SELECT url, first(host) AS host,
         arg_max(status, (ts, seq)) AS last_status,
         max((ts, seq)) FILTER (WHERE status IN ('FETCHED', 'ERROR')) AS fe_key,
         arg_max(status, (ts, seq)) FILTER (WHERE status IN ('FETCHED', 'ERROR')) AS fe_status,
         arg_max(ts, (ts, seq)) FILTER (WHERE status IN ('FETCHED', 'ERROR')) AS fe_ts,
         min(ts) AS first_ts
  FROM ev GROUP BY url)
SELECT coalesce(f.url, a.url) AS url,
       CASE WHEN a.url IS NULL THEN f.status ELSE a.last_status END AS status,
       CASE WHEN a.url IS NULL THEN f.nextfetchdate
            WHEN a.fe_ts IS NOT NULL THEN a.fe_ts + CASE WHEN a.fe_status = 'FETCHED'
                 THEN INTERVAL 1440 MINUTE ELSE INTERVAL 30 MINUTE END
            WHEN f.url IS NOT NULL THEN f.nextfetchdate
            ELSE a.first_ts END AS nextfetchdate,
       f.metadata,
       CASE WHEN f.url IS NULL THEN 0 ELSE f.bucket END AS bucket,
       CASE WHEN f.url IS NULL THEN a.host ELSE f.host END AS host,
       CASE WHEN f.url IS NULL THEN 0 ELSE f.depth END AS depth,
       f.claimed_at
FROM frontier f FULL OUTER JOIN agg a ON f.url = a.url
"""


def host_error_rates(spark: SparkSession, base: str) -> DataFrame:
    return st.host_error_rates(_events(spark, base))


HOST_ERROR_RATES_SQL = f"""
SELECT host, count(*) AS events,
       count(*) FILTER (WHERE status = 'FETCHED') AS fetched,
       count(*) FILTER (WHERE status IN ('ERROR', 'FETCH_ERROR')) AS failed,
       count(*) FILTER (WHERE status = 'REDIRECT') AS redirects,
       CASE WHEN count(*) FILTER (WHERE status IN ('FETCHED', 'ERROR', 'FETCH_ERROR')) > 0
            THEN (count(*) FILTER (WHERE status IN ('ERROR', 'FETCH_ERROR')))::DOUBLE
                 / count(*) FILTER (WHERE status IN ('FETCHED', 'ERROR', 'FETCH_ERROR')) END AS error_rate
FROM ({NORMALIZED_EVENTS_SQL}) GROUP BY host
"""


def daily_crawl_activity(spark: SparkSession, base: str) -> DataFrame:
    return st.daily_crawl_activity(_events(spark, base))


DAILY_CRAWL_ACTIVITY_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, status, count(*) AS events, count(DISTINCT url) AS urls
FROM ({NORMALIZED_EVENTS_SQL}) GROUP BY 1, 2
"""


def crawl_metrics(spark: SparkSession, base: str) -> DataFrame:
    return st.crawl_metrics(_events(spark, base))


CRAWL_METRICS_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start,
       to_timestamp(floor(epoch(ts) / 30) * 30 + 30) AS window_end,
       count(*) AS events,
       count(*) FILTER (WHERE status = 'NEW') AS discovered,
       count(*) FILTER (WHERE status = 'FETCHED') AS fetched,
       count(*) FILTER (WHERE status IN ('ERROR', 'FETCH_ERROR')) AS errors,
       count(*) FILTER (WHERE status = 'REDIRECT') AS redirects,
       count(DISTINCT url) AS urls
FROM ({NORMALIZED_EVENTS_SQL}) GROUP BY 1, 2
"""


def approx_distinct_urls(spark: SparkSession, base: str) -> DataFrame:
    return st.approx_distinct_urls(_events(spark, base))


def fetch_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return st.fetch_latency_quantiles(_events(spark, base))


def audit_sample(spark: SparkSession, base: str) -> DataFrame:
    """One-in-ten sample of raw events by url hash, written once.

    The total row count is observed during the same scan (``DataFrame.observe``)
    and written next to the sample, so the table is read only once.
    """
    tune(spark)
    raw = read_table(spark, base, "status_events")
    observation = Observation("audit_sample")
    counted = raw.observe(observation, F.count(F.lit(1)).alias("rows"))
    sample, _ = st.audit_sample(counted)
    run = job_dir(spark, "audit_sample")
    sample.write.parquet(f"{run}/sample")
    total = observation.get["rows"]
    spark.createDataFrame([(int(total),)], "rows bigint").write.parquet(f"{run}/total")
    return spark.read.parquet(f"{run}/sample")


AUDIT_SAMPLE_SQL = """
SELECT url, status, ts, seq, stage FROM status_events
WHERE ('0x' || substr(sha1(url), 1, 8))::UBIGINT % 10 = 0
"""
