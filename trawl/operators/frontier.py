"""Frontier (URL queue) operators: selection, claims, completions and reports.

The frontier is a DataFrame keyed by ``url`` with the declared ``FRONTIER``
schema. Operators that change it return the whole new frontier; the jobs in
``trawl.plans`` publish it as a new snapshot instead of updating in place.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions.text import is_blank, strip_ws
from trawl.functions.urls import authority_host, has_authority, url_part

FRONTIER_COLUMNS = ["url", "status", "nextfetchdate", "metadata", "bucket", "host", "depth", "claimed_at"]
SELECTABLE = ("NEW", "DISCOVERED")
RECRAWLABLE = ("NEW", "DISCOVERED", "FETCHED", "ERROR")
DEFAULT_NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for an aware (or UTC) datetime, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def load_frontier(frontier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a frontier scan into usable rows and rows with a blank url."""
    blank = is_blank("url")
    return frontier.filter(~blank), frontier.filter(blank)


def due_filter(now: datetime, recrawl: bool = False) -> Column:
    statuses = RECRAWLABLE if recrawl else SELECTABLE
    nfd = F.col("nextfetchdate")
    return (F.col("status").isin(*statuses) & (nfd.isNull() | (nfd <= ts_lit(now)))
            & ~is_blank("url"))


def due_urls(frontier: DataFrame, now: datetime = DEFAULT_NOW, recrawl: bool = False) -> DataFrame:
    """Rows due for fetching: selectable status, no date or a date not after now, non-blank url."""
    return frontier.filter(due_filter(now, recrawl))


def claim_batch(frontier: DataFrame, n: int = 80, now: datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """Take the next ``n`` due rows and mark exactly those as FETCHING.

    Order: nextfetchdate ascending with nulls first, then url. Returns
    ``(batch, new_frontier)``; the batch has ``claim_rank`` 1..n. The top-n is a
    global ``TakeOrderedAndProject`` (each task keeps n rows).
    """
    order = [F.col("nextfetchdate").asc_nulls_first(), F.col("url").asc()]
    top = due_urls(frontier, now).select("url", "nextfetchdate", "host", "depth").orderBy(*order).limit(n)
    batch = top.withColumn("claim_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    claimed = batch.select(F.col("url").alias("_claimed"))
    hit = F.col("_claimed").isNotNull()
    new = (
        frontier.join(claimed, frontier["url"] == claimed["_claimed"], "left")
        .withColumn("status", F.when(hit, F.lit("FETCHING")).otherwise(F.col("status")))
        .withColumn("claimed_at", F.when(hit, ts_lit(now)).otherwise(F.col("claimed_at")))
        .select(*FRONTIER_COLUMNS)
    )
    return batch.select("url", "claim_rank", "nextfetchdate", "host", "depth"), new


def claim_due(frontier: DataFrame, now: datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """Mark all due rows as FETCHING; returns them and the new frontier."""
    due = F.coalesce(due_filter(now, False), F.lit(False))
    new = frontier.withColumns({
        "status": F.when(due, F.lit("FETCHING")).otherwise(F.col("status")),
        "claimed_at": F.when(due, ts_lit(now)).otherwise(F.col("claimed_at"))})
    return due_urls(frontier, now).select("url", "nextfetchdate", "host", "depth"), new.select(*FRONTIER_COLUMNS)


def newest_capture(captures: DataFrame) -> DataFrame:
    """Newest capture per exact url (latest fetched_at, then larger capture_id).

    A partial ``max_by`` aggregate: one row per url leaves each task, so a url
    with many refetches does not skew the shuffle.
    """
    key = F.struct("fetched_at", "capture_id")
    return captures.groupBy("url").agg(
        F.max_by(F.struct("capture_id", "http_status", "fetched_at"), key).alias("c")
    ).select("url", "c.capture_id", "c.http_status", "c.fetched_at")


def complete_batch(frontier: DataFrame, captures: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Record outcomes of claimed (FETCHING) rows; other rows are unchanged.

    The newest capture of the url decides: 2xx gives FETCHED due in five
    minutes; anything else, or no capture, gives ERROR with the date kept.
    Changed rows get a null claimed_at.
    """
    fetching = frontier.filter(F.col("status") == "FETCHING").select(F.col("url").alias("_u"))
    latest = newest_capture(captures.join(fetching, captures["url"] == fetching["_u"], "left_semi"))
    latest = latest.select(F.col("url").alias("_u"), F.col("http_status").alias("_code"))
    j = frontier.join(latest, frontier["url"] == latest["_u"], "left")
    claimed = F.col("status") == "FETCHING"
    ok = F.col("_code").between(200, 299)
    return j.select(
        "url",
        F.when(claimed & ok, F.lit("FETCHED")).when(claimed, F.lit("ERROR")).otherwise(F.col("status")).alias("status"),
        F.when(claimed & ok, ts_lit(now) + F.expr("INTERVAL 5 MINUTES")).otherwise(F.col("nextfetchdate")).alias("nextfetchdate"),
        "metadata", "bucket", "host", "depth",
        F.when(claimed, F.lit(None).cast("timestamp")).otherwise(F.col("claimed_at")).alias("claimed_at"),
    )


def expire_claims(frontier: DataFrame, now: datetime = DEFAULT_NOW, timeout_s: int = 300) -> DataFrame:
    """FETCHING rows claimed more than ``timeout_s`` ago (or never stamped) become ERROR."""
    limit = ts_lit(now) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(timeout_s))
    expired = (F.col("status") == "FETCHING") & (F.col("claimed_at").isNull() | (F.col("claimed_at") < limit))
    return frontier.select(
        "url",
        F.when(expired, F.lit("ERROR")).otherwise(F.col("status")).alias("status"),
        "nextfetchdate", "metadata", "bucket", "host", "depth",
        F.when(expired, F.lit(None).cast("timestamp")).otherwise(F.col("claimed_at")).alias("claimed_at"),
    )


def frontier_summary(frontier: DataFrame) -> DataFrame:
    """URL count per exact status plus one total row (status null, is_total true)."""
    return (
        frontier.rollup("status")
        .agg(F.count(F.lit(1)).alias("url_count"), F.grouping_id().alias("_g"))
        .select("status", (F.col("_g") == 1).alias("is_total"), "url_count")
    )


def plan_host(host: str = "host", url: str = "url") -> Column:
    """The row's host, else the url's authority lower-cased without port, else 'unknown'."""
    u = strip_ws(F.col(url))
    from_url = F.when(has_authority(u), authority_host(url_part(u, "authority")))
    from_url = F.when(from_url != "", from_url)
    return F.coalesce(F.col(host), from_url, F.lit("unknown"))


def host_fetch_plan(due: DataFrame, now: datetime = DEFAULT_NOW, delay_s: float = 1.0, cap: int = 50) -> DataFrame:
    """Per host, one request at a time ``delay_s`` apart, at most ``cap`` slots.

    The ``row_number() <= cap`` filter lets Spark apply a per-task group limit
    before the shuffle, so a host holding a large share of the queue sends at
    most ``cap`` rows per task to the window.
    """
    w = Window.partitionBy("host").orderBy(F.col("nextfetchdate").asc_nulls_first(), F.col("url").asc())
    ranked = (
        due.select(F.col("url"), plan_host().alias("host"), "nextfetchdate")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= cap)
    )
    slot = (F.col("_rn") - 1).cast("int")
    micros = (slot.cast("double") * F.lit(delay_s * 1_000_000)).cast("long")
    return ranked.select(
        "url", "host", slot.alias("slot"),
        F.timestamp_micros(F.unix_micros(ts_lit(now)) + micros).alias("not_before"),
    )


def frontier_host_profile(frontier: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Per host: queue size, due, fetched and failing rows, oldest due date, deepest row."""
    due = due_filter(now)
    st = F.col("status")
    return (
        frontier.select(plan_host().alias("host"), "status", "nextfetchdate", "depth", due.alias("_due"), "url")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.count_if(F.col("_due")).alias("due"),
            F.count_if(st == "FETCHED").alias("fetched"),
            F.count_if(st.isin("ERROR", "FETCH_ERROR")).alias("errors"),
            F.min(F.when(F.col("_due"), F.col("nextfetchdate"))).alias("oldest_due"),
            F.max("depth").alias("max_depth"),
        )
    )


def frontier_depth_profile(frontier: DataFrame) -> DataFrame:
    return frontier.groupBy("depth", "status").agg(F.count(F.lit(1)).alias("url_count"))


def filter_depth(frontier: DataFrame, max_depth: int = 2) -> DataFrame:
    """Rows within the depth limit; a null depth counts as 0."""
    return frontier.filter(F.coalesce(F.col("depth"), F.lit(0)) <= max_depth)


def is_seed(url: Column) -> Column:
    """Whether a trimmed url can be crawled: http or https, with a host."""
    return F.regexp_like(url, F.lit(r"(?i)^https?://(?:[^@/?#]*@)?[^:/?#@\s]+"))


def seed_frontier(frontier: DataFrame, seeds: DataFrame, now: datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """Add valid seed URLs as NEW, due-now, depth-0 rows; existing rows are untouched.

    A seed is valid when, trimmed, it starts with http:// or https:// and a
    non-empty host. Repeated seeds give one row whose metadata carries the
    first non-null company_id (by submission time). Returns
    ``(new_frontier, invalid_seeds)``.
    """
    s = seeds.withColumn("_u", strip_ws("url"))
    valid = is_seed(F.col("_u"))
    good, bad = s.filter(valid), s.filter(~valid | F.col("_u").isNull())
    per_url = good.groupBy("_u").agg(
        F.min_by("company_id", F.when(F.col("company_id").isNotNull(), F.struct("submitted_at", "company_id")))
        .alias("company_id")
    )
    existing = frontier.select(strip_ws("url").alias("_u"))
    fresh = per_url.join(existing, "_u", "left_anti")
    host = authority_host(url_part(F.col("_u"), "authority"))
    new_rows = fresh.select(
        F.col("_u").alias("url"),
        F.lit("NEW").alias("status"),
        ts_lit(now).alias("nextfetchdate"),
        F.to_json(F.struct(F.col("company_id")), {"ignoreNullFields": "false"}).alias("metadata"),
        F.lit(0).alias("bucket"),
        host.alias("host"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("timestamp").alias("claimed_at"),
    )
    return frontier.select(*FRONTIER_COLUMNS).unionByName(new_rows), bad.drop("_u")


def resolve_captures(frontier: DataFrame, captures: DataFrame, max_bytes: int = 5_242_880) -> DataFrame:
    """Give each FETCHING url its newest capture and outcome, body cut to ``max_bytes``."""
    fetching = frontier.filter(F.col("status") == "FETCHING").select("url")
    cand = captures.join(fetching, "url", "left_semi")
    key = F.struct("fetched_at", "capture_id")
    latest = cand.groupBy("url").agg(
        F.max_by(F.struct("capture_id", "http_status", "content"), key).alias("c"))
    j = fetching.join(latest, "url", "left")
    code = F.col("c.http_status")
    body = F.col("c.content")
    return j.select(
        "url",
        F.col("c.capture_id").alias("capture_id"),
        code.alias("http_status"),
        F.when(code.between(200, 299), F.lit("FETCHED")).when(code.between(300, 399), F.lit("REDIRECT"))
        .otherwise(F.lit("ERROR")).alias("outcome"),
        F.substring(body, 1, max_bytes).alias("body"),
        (F.octet_length(body) > max_bytes).alias("truncated"),
    )


def capture_changes(captures: DataFrame) -> DataFrame:
    """Input: url, capture_id, fetched_at, h (body hash). Per url with 2+ captures:
    captures, distinct bodies, changes between consecutive captures, first and last fetch.

    The window is partitioned by url, and a url's captures are its refetches,
    so each window group stays small.
    """
    w = Window.partitionBy("url").orderBy("fetched_at", "capture_id")
    prev = F.lag("h").over(w)
    x = captures.withColumn("_changed", prev.isNotNull() & (prev != F.col("h")))
    return x.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"), F.count_distinct("h").alias("bodies"),
        F.count_if("_changed").alias("changes"), F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    ).filter(F.col("captures") >= 2)
