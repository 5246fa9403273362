"""Status-event streams: frontier tracking, validated ingest, discovery
de-duplication and windowed crawl metrics.

The library functions take a streaming DataFrame of raw events, the base
frontier where needed, and a run folder. Reusing a run folder resumes from
its checkpoint; every micro-batch writes its outputs as version ``batch_id``
of write-once snapshots, so a replayed batch changes nothing.

The job functions of (spark, folder of tables) read ``status_events`` as a
stream, run it until caught up and return the final result table. With a run
folder of an earlier call they go on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import history
from trawl.operators import status as st
from trawl.plans.status_jobs import NORMALIZED_EVENTS_SQL
from trawl.session import job_dir, tune
from trawl.sources.snapshots import SnapshotStore
from trawl.sources.tables import FRONTIER, read_table
from trawl.streaming.common import EventStore, latest_before, run_until_caught_up, stream_table

EVENT_COLUMNS = ["seq", "url", "status", "host", "ts", "stage"]


# --------------------------------------------------------------------------
# frontier tracking
# --------------------------------------------------------------------------

def track_status(spark: SparkSession, events: DataFrame, frontier: DataFrame, run: str) -> SnapshotStore:
    """Keep the frontier current from a stream of raw status events.

    The fold state per url (see ``trawl.operators.status``) is merged batch by
    batch; the frontier snapshot of each batch is the base frontier with the
    merged state applied, so late and repeated events give exactly the
    result of applying all events at once.
    """
    state = SnapshotStore(spark, f"{run}/state")
    out = SnapshotStore(spark, f"{run}/frontier")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in out.versions():
            return
        good, _ = st.normalize_status_events(batch)
        incoming = st.fold_state(good)
        prev_v = latest_before(state, batch_id)
        merged = incoming if prev_v is None else st.merge_states(state.read(version=prev_v), incoming)
        state.publish(merged, version=batch_id)
        current = state.read(version=batch_id)
        out.publish(st.apply_state(frontier, current), version=batch_id)

    run_until_caught_up(events, handle, f"{run}/checkpoint", None)
    return out


def track_status_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    tune(spark)
    run = run or job_dir(spark, "track_status_stream")
    out = track_status(spark, stream_table(spark, base, "status_events"), read_table(spark, base, "frontier"), run)
    if out.current() is None:
        return read_table(spark, base, "frontier")
    return out.read(FRONTIER)


# --------------------------------------------------------------------------
# validated ingest
# --------------------------------------------------------------------------

def ingest_status(spark: SparkSession, events: DataFrame, run: str) -> EventStore:
    """Validate, quarantine, de-duplicate by seq and append clean events by day."""
    store = EventStore(spark, f"{run}/events")
    quarantine = f"{run}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = st.normalize_status_events(batch, dedupe=False)
        bad = bad.dropDuplicates(["seq"]).withColumn("batch_id", F.lit(batch_id))
        SnapshotStore(spark, f"{quarantine}/b={batch_id}").publish(bad, 0)
        store.append_new(good.withColumn("day", st.utc_day(F.col("ts"))))

    run_until_caught_up(events, handle, f"{run}/checkpoint", None)
    return store


def ingest_status_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    tune(spark)
    run = run or job_dir(spark, "ingest_status_stream")
    store = ingest_status(spark, stream_table(spark, base, "status_events"), run)
    return store.read().select(*EVENT_COLUMNS, "day")


INGEST_STATUS_STREAM_SQL = f"""
SELECT seq, url, status, host, ts, stage, CAST(timezone('UTC', ts) AS DATE) AS day
FROM ({NORMALIZED_EVENTS_SQL})
"""


def host_outages(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """When each host was down, so that its fetches can pause and be repeated later.

    The stream keeps the clean events current; outages are read from all of them, so late events count in their place.
    """
    tune(spark)
    store = ingest_status(spark, stream_table(spark, base, "status_events"), run or job_dir(spark, "host_outages"))
    events = store.read() if store.exists() else st.normalize_status_events(read_table(spark, base, "status_events"))[0]
    return history.host_outages(events)


HOST_OUTAGES_SQL = f"""
WITH fetches AS (
  SELECT host, url, ts, seq, status = 'FETCHED' AS success FROM ({NORMALIZED_EVENTS_SQL})
  WHERE status IN ('FETCHED', 'ERROR', 'FETCH_ERROR') AND host <> 'unknown'),
numbered AS (
  SELECT *, coalesce(sum(success::INT) OVER (PARTITION BY host ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM fetches)
SELECT host, arg_min(seq, (ts, seq)) FILTER (NOT success) AS first_seq, min(ts) FILTER (NOT success) AS started,
       max(ts) FILTER (NOT success) AS last_failure, min(ts) FILTER (success) AS ended,
       count(*) FILTER (NOT success) AS failures, count(DISTINCT url) FILTER (NOT success) AS urls
FROM numbered GROUP BY host, run HAVING count(DISTINCT url) FILTER (NOT success) >= 3
"""


# --------------------------------------------------------------------------
# discovery de-duplication and metrics: recompute only what a batch touched
# --------------------------------------------------------------------------

def dedupe_discoveries_stream(spark: SparkSession, events: DataFrame, run: str, gap_s: int = 3600) -> SnapshotStore:
    """Kept discoveries, exact for any lateness.

    Each batch appends its raw-DISCOVERED events to an event store partitioned
    by day. Events can only change what is kept after them, so the rule is
    re-run for each url from its first new event on, starting with the last
    discovery kept before it. Only days since the oldest new event are read.
    """
    store = EventStore(spark, f"{run}/discoveries")
    out = SnapshotStore(spark, f"{run}/kept")
    place = F.struct("ts", "seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in out.versions():
            return
        raw = batch.filter(F.col("status") == "DISCOVERED")
        good, _ = st.normalize_status_events(raw)
        good = good.select("seq", "url", "ts", st.utc_day(F.col("ts")).alias("day")).persist()
        days = store.append_new(good)
        if not days:
            return
        prev_v = latest_before(out, batch_id)
        if prev_v is None:
            kept = st.dedupe_discoveries(store.read(), gap_s)
        else:
            since = good.groupBy("url").agg(F.min(place).alias("since"))
            later = store.read().where(F.col("day") >= min(days)).join(since, "url").where(place >= F.col("since"))
            before = out.read(version=prev_v).join(since, "url", "left").where(F.col("since").isNull() | (place < F.col("since")))
            last = before.where("since IS NOT NULL").groupBy("url").agg(F.max(place).alias("last")).select("last.seq", "url", "last.ts")
            redone = st.dedupe_discoveries(later.select("seq", "url", "ts").unionByName(last), gap_s)
            kept = before.select("seq", "url", "ts").unionByName(redone.join(last.select("seq"), "seq", "left_anti"))
        out.publish(kept.select("seq", "url", "ts"), version=batch_id)
        good.unpersist()

    run_until_caught_up(events, handle, f"{run}/checkpoint", None)
    return out


def dedupe_discoveries(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    tune(spark)
    run = run or job_dir(spark, "dedupe_discoveries")
    out = dedupe_discoveries_stream(spark, stream_table(spark, base, "status_events"), run)
    if out.current() is None:
        return spark.createDataFrame([], "seq bigint, url string, ts timestamp")
    return out.read()


def crawl_metrics_stream(spark: SparkSession, events: DataFrame, run: str, width_s: int = 30) -> SnapshotStore:
    """Windowed outcome counts, exact for any lateness.

    Each batch appends its clean events to the event store, then recomputes the
    windows it touched from the store (reading only their day partitions) and
    replaces those windows in the result snapshot.
    """
    store = EventStore(spark, f"{run}/events")
    out = SnapshotStore(spark, f"{run}/metrics")
    width = f"{width_s} seconds"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in out.versions():
            return
        good, _ = st.normalize_status_events(batch)
        good = good.select("seq", "url", "status", "ts", st.utc_day(F.col("ts")).alias("day")).persist()
        days = store.append_new(good)
        touched = good.select(F.window("ts", width).start.alias("window_start")).distinct()
        if not days:
            return
        hist = store.read_parts(days)
        redone = st.crawl_metrics(hist, width).join(touched, "window_start", "left_semi")
        prev_v = latest_before(out, batch_id)
        res = redone if prev_v is None else out.read(version=prev_v).join(
            touched, "window_start", "left_anti").unionByName(redone)
        out.publish(res, version=batch_id)
        good.unpersist()

    run_until_caught_up(events, handle, f"{run}/checkpoint", None)
    return out


def crawl_metrics(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    tune(spark)
    run = run or job_dir(spark, "crawl_metrics")
    out = crawl_metrics_stream(spark, stream_table(spark, base, "status_events"), run)
    if out.current() is None:
        return st.crawl_metrics(st.normalize_status_events(read_table(spark, base, "status_events"))[0])
    return out.read()
