"""Order-dependent reports over the events of a key, when one key may hold a large share of all rows.

Rows are dealt into ranges by key *and* time, so a busy key fills many ranges, each read by its own task.
What a row needs of its predecessor comes from a window within the range; what it needs from before the range comes
from a summary of the earlier ranges of its key, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.session import cut


def in_ranges(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Write the rows in ranges of about equal size, by key and order, and add ``range``, the number of each row's range."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut(rows.repartitionByRange(n, key, *order).withColumn("range", F.spark_partition_id()), "ranges")


def _within(key: str, *order: str):
    return Window.partitionBy("range", key).orderBy(*order)


def _earlier(key: str):
    """Earlier ranges of a key; one row for each range and key."""
    return Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)


def status_periods(events: DataFrame) -> DataFrame:
    """Turn clean status events into periods of equal status.

    Input: ``url``, ``status``, ``ts``, ``seq``, one row for each ``seq``. Per url, in order of (ts, seq), neighbouring events of one
    status form a period. Columns: url, period (0-based), status, valid_from, valid_to (start of the next
    period, null for the last), events.
    """
    rows = in_ranges(events.select("url", "status", "ts", "seq"), "url", "ts", "seq")
    order = _within("url", "ts", "seq")
    before = F.lag("status").over(order)
    rows = rows.withColumn("starts", (before.isNull() | (before != F.col("status"))).cast("bigint"))
    ranges = rows.groupBy("url", "range").agg(
        F.min(F.struct("ts", "seq", "status")).alias("first"), F.max(F.struct("ts", "seq", "status")).alias("last"), F.sum("starts").alias("starts"))
    # The first event of a range continues the period before it if the status is the same.
    goes_on = F.coalesce(F.lag("last.status").over(Window.partitionBy("url").orderBy("range")) == F.col("first.status"), F.lit(False))
    ranges = ranges.withColumn("goes_on", goes_on.cast("bigint"))
    ranges = ranges.select("url", "range", "goes_on", F.coalesce(F.sum(F.col("starts") - F.col("goes_on")).over(_earlier("url")), F.lit(0)).alias("periods"))
    ranges = cut(ranges, "status-ranges")
    so_far = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    first_here = F.row_number().over(order) == 1
    rows = rows.withColumn("so_far", so_far).withColumn("first_here", first_here).join(ranges, ["url", "range"])
    period = F.col("periods") + F.col("so_far") - F.col("goes_on") - 1
    begins = (F.col("starts") == 1) & ~(F.col("first_here") & (F.col("goes_on") == 1))
    rows = rows.select("url", "status", "ts", period.alias("period"), begins.alias("begins"))
    # The event that begins a period also ends the one before it.
    marks = F.array(F.struct("period", "status", F.col("ts").alias("begun"), F.lit(None).cast("timestamp").alias("ended"), F.lit(1).alias("n")),
                    F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast("string").alias("status"),
                             F.lit(None).cast("timestamp").alias("begun"), F.col("ts").alias("ended"), F.lit(0).alias("n")))
    ends_one = F.col("begins") & (F.col("period") > 0)
    marked = rows.select("url", F.explode(F.when(ends_one, marks).otherwise(F.slice(marks, 1, 1))).alias("m")).select("url", "m.*")
    return marked.groupBy("url", "period").agg(
        F.max("status").alias("status"), F.min("begun").alias("valid_from"), F.min("ended").alias("valid_to"), F.sum("n").alias("events"))


FEWEST_URLS = 3


def host_outages(events: DataFrame, fewest_urls: int = FEWEST_URLS) -> DataFrame:
    """Find when each host was down: failures of several urls without a successful fetch between them.

    Input: clean status events (``host``, ``url``, ``status``, ``ts``, ``seq``), one row for each ``seq``. Events without a host, and those
    that are neither a fetch nor a failure, don't count. Per host, in order of (ts, seq), the failures between two
    successes are one run; with ``fewest_urls`` different urls it is an outage.
    Columns: host, first_seq, started, last_failure, ended (the success that follows, null if none does), failures, urls.
    """
    fetched = events.where(F.col("status").isin("FETCHED", "ERROR", "FETCH_ERROR") & (F.col("host") != "unknown"))
    rows = in_ranges(fetched.select("host", "url", "ts", "seq", (F.col("status") == "FETCHED").alias("success")), "host", "ts", "seq")
    ranges = rows.groupBy("host", "range").agg(F.count_if("success").alias("successes"))
    ranges = ranges.select("host", "range", F.coalesce(F.sum("successes").over(_earlier("host")), F.lit(0)).alias("earlier"))
    # A run and the success that ends it have the same number of successes before them.
    here = F.count_if("success").over(_within("host", "ts", "seq").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("here", here).join(ranges, ["host", "range"]).withColumn("run", F.col("earlier") + F.col("here"))
    failure = F.when(~F.col("success"), F.struct("ts", "seq"))
    by_url = rows.groupBy("host", "run", "url").agg(
        F.min(failure).alias("first"), F.max(failure).alias("last"), F.min(F.when(F.col("success"), F.col("ts"))).alias("ended"),
        F.count_if(~F.col("success")).alias("failures"))
    runs = by_url.groupBy("host", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("ended").alias("ended"), F.sum("failures").alias("failures"),
        F.count_if(F.col("failures") > 0).alias("urls"))
    return runs.where(F.col("urls") >= fewest_urls).select(
        "host", F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("started"), F.col("last.ts").alias("last_failure"), "ended", "failures", "urls")


RETRY_SECONDS, DEFAULT_SECONDS = 1800, 86_400


def recrawl_schedule(fetches: DataFrame) -> DataFrame:
    """Plan each url's next fetch from how often its content changed.

    Input: ``url``, ``fetch_id``, ``fetched_at``, ``http_status``, ``content_sha1``. A fetch is usable if it brought a body (2xx with a
    hash) or said that nothing changed (304). A body that differs from the one before it is a change. The next
    fetch comes after the mean time between changes; half an hour after a failure; a day after a single observation.
    Columns: url, observations, changes, interval_s, next_fetch.
    """
    body = F.when(F.col("http_status").between(200, 299), F.col("content_sha1"))
    usable = body.isNotNull() | F.coalesce(F.col("http_status") == 304, F.lit(False))
    rows = in_ranges(fetches.select("url", "fetched_at", "fetch_id", body.alias("body"), usable.alias("usable")), "url", "fetched_at", "fetch_id")
    earlier = _within("url", "fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("changed", F.col("body") != F.last("body", ignorenulls=True).over(earlier))
    with_body, place = F.col("body").isNotNull(), F.struct("fetched_at", "fetch_id")
    ranges = rows.groupBy("url", "range").agg(
        F.count_if("usable").alias("observations"), F.count_if("changed").alias("changes"),
        F.min_by("body", F.when(with_body, place)).alias("first_body"), F.max_by("body", F.when(with_body, place)).alias("last_body"),
        F.min(F.when(F.col("usable"), F.col("fetched_at"))).alias("first_seen"), F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_seen"),
        F.max(F.struct("fetched_at", "fetch_id", "usable")).alias("last"))
    changed_between = F.col("first_body") != F.last("last_body", ignorenulls=True).over(_earlier("url"))
    urls = ranges.withColumn("between", changed_between).groupBy("url").agg(
        F.sum("observations").alias("observations"), (F.sum("changes") + F.count_if("between")).alias("changes"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("last").alias("last"))
    seen_for = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    mean = F.floor(seen_for / (1_000_000 * F.greatest("changes", F.lit(1))))
    interval = (F.when(~F.col("last.usable"), F.lit(RETRY_SECONDS)).when(seen_for == 0, F.lit(DEFAULT_SECONDS))
                .otherwise(F.greatest(mean, F.lit(1)))).cast("bigint")
    return urls.select("url", "observations", "changes", interval.alias("interval_s"),
                       _seconds_after(F.col("last.fetched_at"), interval).alias("next_fetch"))


def _seconds_after(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)
