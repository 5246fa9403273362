"""Jobs over past events: periods of status and recrawl plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl.operators import history
from trawl.operators.status import normalize_status_events
from trawl.session import tune
from trawl.sources.tables import read_table


def url_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods of equal status of each url, from which the queue's state at any past moment can be read."""
    events, _ = normalize_status_events(read_table(tune(spark), base, "status_events"))
    return history.status_periods(events)


def recrawl_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Each url's next fetch, from how often its content changed between past fetches."""
    return history.recrawl_schedule(read_table(tune(spark), base, "fetch_history"))


URL_STATUS_HISTORY_SQL = """
WITH clean AS (
  SELECT DISTINCT ON (seq) seq, url, ts,
         CASE status WHEN 'DISCOVERED' THEN 'NEW' WHEN 'REDIRECTION' THEN 'REDIRECT' ELSE status END AS status
  FROM status_events WHERE status IS NOT NULL AND trim(url, E' \\t\\n\\r') <> ''),
starts AS (
  SELECT *, coalesce(lag(status) OVER w <> status, true) AS starts FROM clean WINDOW w AS (PARTITION BY url ORDER BY ts, seq)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY url ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) - 1 AS period FROM starts),
periods AS (
  SELECT url, period, min(status) AS status, min(ts) AS valid_from, count(*) AS events FROM numbered GROUP BY url, period)
SELECT url, period::BIGINT AS period, status, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY period) AS valid_to, events
FROM periods
"""

RECRAWL_SCHEDULE_SQL = """
WITH rows_ AS (
  SELECT *, http_status BETWEEN 200 AND 299 AND content_sha1 IS NOT NULL AS fetched,
         coalesce(http_status = 304, false) AS unchanged FROM fetch_history),
bodies AS (
  SELECT url, count(*) FILTER (content_sha1 <> before) AS changes FROM (
    SELECT url, content_sha1, lag(content_sha1) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS before
    FROM rows_ WHERE fetched) GROUP BY url),
urls AS (
  SELECT url, count(*) FILTER (fetched OR unchanged) AS observations,
         min(fetched_at) FILTER (fetched OR unchanged) AS first_seen, max(fetched_at) FILTER (fetched OR unchanged) AS last_seen,
         arg_max(coalesce(fetched, false) OR unchanged, (fetched_at, fetch_id)) AS last_usable, max(fetched_at) AS last_fetch
  FROM rows_ GROUP BY url),
planned AS (
  SELECT url, observations, coalesce(changes, 0) AS changes, last_fetch,
         CASE WHEN NOT last_usable THEN 1800 WHEN first_seen = last_seen THEN 86400
              ELSE greatest((epoch_us(last_seen) - epoch_us(first_seen)) // (1000000 * greatest(coalesce(changes, 0), 1)), 1) END AS interval_s
  FROM urls LEFT JOIN bodies USING (url))
SELECT url, observations, changes, interval_s::BIGINT AS interval_s, last_fetch + to_seconds(interval_s) AS next_fetch FROM planned
"""
