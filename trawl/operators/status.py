"""Status events: normalisation, the per-URL fold into the frontier, and reports.

The fold that turns events into frontier rows is order-dependent, but every
part of it is a max or min over ``(ts, seq)``:

* status = status of the last event,
* date   = last FETCHED/ERROR event's ts plus its delay, else the existing
  row's date (even null), else the first event's ts for a new url.

So events reduce to one *fold state* row per url with ``max_by``/``min``
partial aggregates (map-side combined, so a url holding a large share of
events does not skew the shuffle), and two fold states merge with
``greatest``/``least``. Merging is associative, commutative and idempotent:
applying the same events twice, late, or split into any micro-batches gives
the same frontier. The streaming tracker reuses these functions unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions.text import is_blank
from trawl.functions.urls import host_of
from trawl.operators.frontier import FRONTIER_COLUMNS

STATUS_MAP = {"DISCOVERED": "NEW", "REDIRECTION": "REDIRECT"}
DELAY_MINUTES = {"FETCHED": 1440, "ERROR": 30}
EVENT_COLUMNS = ["seq", "url", "status", "host", "ts", "stage"]


def _map_status(c: Column) -> Column:
    expr = None
    for raw, mapped in STATUS_MAP.items():
        expr = (F.when(c == raw, F.lit(mapped)) if expr is None else expr.when(c == raw, F.lit(mapped)))
    return expr.otherwise(c)


def event_problems(events: DataFrame) -> Column:
    return F.col("status").isNull() | is_blank("url")


def normalize_status_events(events: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Clean events: one per seq, mapped status and host; plus quarantined rows.

    Repeated deliveries share ``seq``. Events with a null status or a blank url
    are quarantined. DISCOVERED becomes NEW and REDIRECTION becomes REDIRECT;
    other statuses are kept exactly. host is the lower-cased authority without
    user info and port, or 'unknown'.
    """
    ev = events.dropDuplicates(["seq"]) if dedupe else events
    bad = event_problems(ev)
    good = ev.filter(~bad).select(
        "seq", "url", _map_status(F.col("status")).alias("status"),
        host_of("url", unknown="unknown").alias("host"), "ts", "stage",
    )
    return good, ev.filter(bad)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# --------------------------------------------------------------------------
# the fold
# --------------------------------------------------------------------------

STATE_COLUMNS = ["url", "host", "last", "last_fe", "first_ts"]


def fold_state(events: DataFrame) -> DataFrame:
    """Reduce normalised events to one fold-state row per url.

    ``last`` and ``last_fe`` are structs (ts, seq, status) ordered by (ts, seq);
    ``last_fe`` only looks at FETCHED and ERROR events.
    """
    key = F.struct("ts", "seq", "status")
    fe = F.when(F.col("status").isin(*DELAY_MINUTES), key)
    return events.groupBy("url").agg(
        F.first("host").alias("host"),
        F.max(key).alias("last"),
        F.max(fe).alias("last_fe"),
        F.min("ts").alias("first_ts"),
    )


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two fold states (full outer join on url)."""
    x, y = a.alias("x"), b.alias("y")
    return x.join(y, F.col("x.url") == F.col("y.url"), "full_outer").select(
        F.coalesce(F.col("x.url"), F.col("y.url")).alias("url"),
        F.coalesce(F.col("x.host"), F.col("y.host")).alias("host"),
        F.greatest(F.col("x.last"), F.col("y.last")).alias("last"),
        F.greatest(F.col("x.last_fe"), F.col("y.last_fe")).alias("last_fe"),
        F.least(F.col("x.first_ts"), F.col("y.first_ts")).alias("first_ts"),
    )


def _fe_date(last_fe: Column) -> Column:
    minutes = F.when(last_fe["status"] == "FETCHED", F.lit(DELAY_MINUTES["FETCHED"])).otherwise(
        F.lit(DELAY_MINUTES["ERROR"]))
    return last_fe["ts"] + F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def apply_state(frontier: DataFrame, state: DataFrame) -> DataFrame:
    """The new frontier: existing rows updated by their fold state, new urls inserted.

    Existing rows keep host, metadata, bucket, depth and claimed_at. New urls
    get the normalised host and the table defaults (bucket 0, depth 0).
    """
    f = frontier.select(*FRONTIER_COLUMNS).withColumn("_in_f", F.lit(True)).alias("f")
    s = state.select(*STATE_COLUMNS).withColumn("_in_s", F.lit(True)).alias("s")
    j = f.join(s, F.col("f.url") == F.col("s.url"), "full_outer")
    in_f = F.col("f._in_f").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    fe = F.col("s.last_fe")
    date = (
        F.when(~in_s, F.col("f.nextfetchdate"))
        .when(fe.isNotNull(), _fe_date(fe))
        .when(in_f, F.col("f.nextfetchdate"))
        .otherwise(F.col("s.first_ts"))
    )
    return j.select(
        F.coalesce(F.col("f.url"), F.col("s.url")).alias("url"),
        F.when(in_s, F.col("s.last.status")).otherwise(F.col("f.status")).alias("status"),
        date.alias("nextfetchdate"),
        F.col("f.metadata").alias("metadata"),
        F.when(in_f, F.col("f.bucket")).otherwise(F.lit(0)).alias("bucket"),
        F.when(in_f, F.col("f.host")).otherwise(F.col("s.host")).alias("host"),
        F.when(in_f, F.col("f.depth")).otherwise(F.lit(0)).alias("depth"),
        F.col("f.claimed_at").alias("claimed_at"),
    )


def apply_status_events(frontier: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert normalised events into the frontier (see the module docstring)."""
    return apply_state(frontier, fold_state(events))


# --------------------------------------------------------------------------
# reports over the event stream
# --------------------------------------------------------------------------

def host_error_rates(events: DataFrame) -> DataFrame:
    st = F.col("status")
    agg = events.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(st == "FETCHED").alias("fetched"),
        F.count_if(st.isin("ERROR", "FETCH_ERROR")).alias("failed"),
        F.count_if(st == "REDIRECT").alias("redirects"),
    )
    total = F.col("fetched") + F.col("failed")
    return agg.withColumn("error_rate", F.when(total > 0, F.col("failed") / total))


def daily_crawl_activity(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_day(F.col("ts")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("url").alias("urls"))


def crawl_metrics(events: DataFrame, width: str = "30 seconds") -> DataFrame:
    """Counts per tumbling event-time window aligned to the epoch."""
    st = F.col("status")
    return (
        events.groupBy(F.window("ts", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(st == "NEW").alias("discovered"),
            F.count_if(st == "FETCHED").alias("fetched"),
            F.count_if(st.isin("ERROR", "FETCH_ERROR")).alias("errors"),
            F.count_if(st == "REDIRECT").alias("redirects"),
            F.count_distinct("url").alias("urls"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "events", "discovered", "fetched", "errors", "redirects", "urls")
    )


def approx_distinct_urls(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Events and approximate distinct urls per (host, UTC day).

    A DataSketches HLL sketch per group (mergeable, so it is combined map-side
    like any partial aggregate). With ``lg_k`` 12 the relative standard error
    is about 1.6%, so 5% holds for well over 95% of groups; small groups stay
    in the sketch's exact list/set modes.
    """
    return events.groupBy("host", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).alias("approx_urls"),
    )


def fetch_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host, approximate p50/p90 seconds from first NEW to first FETCHED not before it."""
    first_seen = events.filter(F.col("status") == "NEW").groupBy("url").agg(
        F.min("ts").alias("first_seen"), F.first("host").alias("host"))
    fetched = events.filter(F.col("status") == "FETCHED").select("url", F.col("ts").alias("fts"))
    j = fetched.join(first_seen, "url").filter(F.col("fts") >= F.col("first_seen"))
    per_url = j.groupBy("url", "host", "first_seen").agg(F.min("fts").alias("first_fetch"))
    lat = (F.unix_micros("first_fetch") - F.unix_micros("first_seen")) / F.lit(1e6)
    return per_url.withColumn("latency_s", lat).groupBy("host").agg(
        F.count(F.lit(1)).alias("urls"),
        F.percentile_approx("latency_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("latency_s", 0.9, accuracy).alias("p90_s"),
    )


def audit_sample(events: DataFrame, every: int = 10) -> tuple[DataFrame, Column]:
    """Deterministic one-in-``every`` sample by url hash, and the row-count column.

    A url is sampled when the first 8 hex digits of SHA-1(url), read as an
    unsigned integer, are divisible by ``every``; all rows of a sampled url
    are kept.
    """
    h = F.conv(F.substring(F.sha1(F.col("url")), 1, 8), 16, 10).cast("long")
    return events.filter(h % every == 0), F.count(F.lit(1))


def dedupe_discoveries(events: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Per url in (ts, seq) order, keep an event when it is the url's first or at
    least ``gap_s`` seconds after the last kept one.

    The rule is sequential per url, so events are hash-partitioned by url and
    sorted within partitions (Spark's sort spills to disk), then one streaming
    pass per partition keeps only the last kept time of the current url:
    memory stays constant even for a url holding a large share of events.
    Input: seq, url, ts. Output: seq, url, ts.
    """
    x = events.select("seq", "url", "ts").repartition("url").sortWithinPartitions("url", "ts", "seq")
    gap = gap_s * 1_000_000

    def keep_first_in_gap(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        current, last_kept = None, None
        for b in batches:
            urls = b.column(b.schema.get_field_index("url")).to_pylist()
            micros = pc.cast(b.column(b.schema.get_field_index("ts")), pa.int64()).to_pylist()
            mask = []
            for u, t in zip(urls, micros):
                if u != current:
                    current, last_kept = u, None
                if last_kept is None or t - last_kept >= gap:
                    mask.append(True)
                    last_kept = t
                else:
                    mask.append(False)
            yield b.filter(pa.array(mask, type=pa.bool_()))

    return x.mapInArrow(keep_first_in_gap, x.schema)
