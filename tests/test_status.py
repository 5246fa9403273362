"""Frontier and status-event jobs: SQL statements, hand-built cases, batch/stream equality."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck, rows_of_spark
from trawl.operators import frontier as fr
from trawl.operators import status as st
from trawl.plans import frontier_jobs, status_jobs
from trawl.sources.tables import FRONTIER, STATUS_EVENTS, read_table
from trawl.streaming import status_stream

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 1, 31, tzinfo=UTC)

SQL_JOBS = [
    (frontier_jobs, "due_urls"), (frontier_jobs, "due_urls_recrawl"), (frontier_jobs, "claim_batch"),
    (frontier_jobs, "expire_claims"), (frontier_jobs, "frontier_summary"), (frontier_jobs, "host_fetch_plan"),
    (frontier_jobs, "frontier_host_profile"), (frontier_jobs, "frontier_depth_profile"),
    (frontier_jobs, "filter_depth"), (frontier_jobs, "resolve_captures"), (frontier_jobs, "capture_changes"),
    (frontier_jobs, "load_frontier"), (frontier_jobs, "complete_batch"), (frontier_jobs, "seed_frontier"),
    (status_jobs, "normalize_status_events"), (status_jobs, "apply_status_events"),
    (status_jobs, "host_error_rates"), (status_jobs, "daily_crawl_activity"), (status_jobs, "audit_sample"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", SQL_JOBS)
def test_job_equals_sql(spark, module, name, sf):
    base = data_dir(sf)
    assert_same(getattr(module, name)(spark, base), duck(base), getattr(module, name.upper() + "_SQL"))


def frontier_rows(spark, rows):
    return spark.createDataFrame(rows, FRONTIER)


def test_due_rules(spark):
    f = frontier_rows(spark, [
        ("http://a/1", "NEW", None, None, 0, "a", 0, None),
        ("http://a/2", "NEW", NOW, None, 0, "a", 0, None),
        ("http://a/3", "FETCHED", NOW - dt.timedelta(days=1), None, 0, "a", 0, None),
        ("  ", "NEW", None, None, 0, None, 0, None),
        ("http://a/4", "new", None, None, 0, "a", 0, None),
    ])
    assert sorted(r["url"] for r in fr.due_urls(f, NOW).collect()) == ["http://a/1", "http://a/2"]
    assert "http://a/3" in [r["url"] for r in fr.due_urls(f, NOW, recrawl=True).collect()]


def events(spark, rows):
    return spark.createDataFrame(rows, STATUS_EVENTS)


def test_fold_rules(spark):
    t = dt.datetime(2024, 1, 10, 12, tzinfo=UTC)
    f = frontier_rows(spark, [("http://a/x", "NEW", None, None, 3, "a", 1, None)])
    ev = events(spark, [
        ("http://a/x", "FETCHED", t, 1, "fetch"),
        ("http://a/x", "DISCOVERED", t + dt.timedelta(minutes=1), 2, "parse"),
        ("http://a/x", "DISCOVERED", t + dt.timedelta(minutes=1), 2, "parse"),   # a redelivery
        ("not a url", "REDIRECTION", t, 3, None),
        ("http://b/y", "ERROR", t, 4, "fetch"),
        ("http://b/z", None, t, 5, "fetch"),
    ])
    good, bad = st.normalize_status_events(ev)
    assert bad.count() == 1
    out = {r["url"]: r for r in st.apply_status_events(f, good).collect()}
    assert out["http://a/x"]["status"] == "NEW"
    assert out["http://a/x"]["nextfetchdate"] == (t + dt.timedelta(minutes=1440)).replace(tzinfo=None)
    assert out["http://a/x"]["bucket"] == 3
    assert out["not a url"]["status"] == "REDIRECT" and out["not a url"]["host"] == "unknown"
    assert out["http://b/y"]["status"] == "ERROR"
    assert out["http://b/y"]["nextfetchdate"] == (t + dt.timedelta(minutes=30)).replace(tzinfo=None)


def test_applying_twice_changes_nothing(spark):
    base = data_dir("sf0.01")
    f = read_table(spark, base, "frontier")
    good, _ = st.normalize_status_events(read_table(spark, base, "status_events"))
    once = st.apply_status_events(f, good).checkpoint()
    twice = st.apply_status_events(once, good)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_complete_batch(spark):
    f = frontier_rows(spark, [
        ("http://a/ok", "FETCHING", None, None, 0, "a", 0, NOW),
        ("http://a/bad", "FETCHING", NOW, None, 0, "a", 0, NOW),
        ("http://a/none", "NEW", None, None, 0, "a", 0, None),
    ])
    from trawl.sources.tables import CAPTURES
    cap = spark.createDataFrame([
        (1, "http://a/ok", b"", None, {}, 200, NOW), (2, "http://a/bad", b"", None, {}, 200, NOW - dt.timedelta(days=1)),
        (3, "http://a/bad", b"", None, {}, 500, NOW)], CAPTURES)
    out = {r["url"]: r for r in fr.complete_batch(f, cap, NOW).collect()}
    assert out["http://a/ok"]["status"] == "FETCHED"
    assert out["http://a/ok"]["nextfetchdate"] == (NOW + dt.timedelta(minutes=5)).replace(tzinfo=None)
    assert out["http://a/bad"]["status"] == "ERROR" and out["http://a/bad"]["nextfetchdate"] == NOW.replace(tzinfo=None)
    assert out["http://a/none"]["status"] == "NEW"


def split_events(spark, base, folder, parts=4):
    ev = read_table(spark, base, "status_events").withColumn("_p", F.col("seq") % parts)
    for i in range(parts):
        ev.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_stream_equals_batch_after_restart(spark, tmp_path):
    base = data_dir("sf0.01")
    src = tmp_path / "src"
    src.mkdir()
    folders = split_events(spark, base, str(tmp_path / "stage"))
    run = str(tmp_path / "run")
    f = read_table(spark, base, "frontier")

    def stream():
        return (spark.readStream.schema(STATUS_EVENTS).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(str(src)))
    # first run sees half of the files, the restart sees the rest
    for i, folder in enumerate(folders):
        os.rename(folder, src / f"p{i}")
        if i == 1:
            status_stream.track_status(spark, stream(), f, run)
    out = status_stream.track_status(spark, stream(), f, run)
    good, _ = st.normalize_status_events(read_table(spark, base, "status_events"))
    assert rows_of_spark(out.read(FRONTIER)) == rows_of_spark(st.apply_status_events(f, good))


def brute_force_dedupe(rows, gap):
    kept, last = [], {}
    for seq, url, ts in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if url not in last or (ts - last[url]).total_seconds() >= gap:
            kept.append(seq)
            last[url] = ts
    return sorted(kept)


def test_dedupe_discoveries_matches_brute_force(spark):
    base = data_dir("odd")
    good, _ = st.normalize_status_events(read_table(spark, base, "status_events").filter(
        F.col("status") == "DISCOVERED"))
    rows = [(r["seq"], r["url"], r["ts"]) for r in good.select("seq", "url", "ts").collect()]
    got = sorted(r["seq"] for r in st.dedupe_discoveries(good).collect())
    assert got == brute_force_dedupe(rows, 3600)


def test_approx_distinct_urls_error_bound(spark):
    base = data_dir("sf0.1")
    good, _ = st.normalize_status_events(read_table(spark, base, "status_events"))
    approx = st.approx_distinct_urls(good)
    exact = good.groupBy("host", st.utc_day(F.col("ts")).alias("day")).agg(F.count_distinct("url").alias("n"))
    j = approx.join(exact, ["host", "day"]).collect()
    small = [r for r in j if r["n"] < 100]
    assert all(r["approx_urls"] == r["n"] for r in small)
    ok = [r for r in j if abs(r["approx_urls"] - r["n"]) <= 0.05 * r["n"]]
    assert len(ok) >= 0.95 * len(j)


def test_stream_dedupe_and_metrics_equal_batch(spark, tmp_path):
    base = data_dir("sf0.01")
    src = tmp_path / "src"
    src.mkdir()
    folders = split_events(spark, base, str(tmp_path / "stage"), parts=3)
    for i, folder in enumerate(folders):
        os.rename(folder, src / f"p{i}")

    def stream():
        return (spark.readStream.schema(STATUS_EVENTS).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(str(src)))
    kept = status_stream.dedupe_discoveries_stream(spark, stream(), str(tmp_path / "dedupe")).read()
    metrics = status_stream.crawl_metrics_stream(spark, stream(), str(tmp_path / "metrics")).read()
    raw = read_table(spark, base, "status_events")
    disc, _ = st.normalize_status_events(raw.filter(F.col("status") == "DISCOVERED"))
    assert rows_of_spark(kept.select("seq", "url", "ts")) == rows_of_spark(st.dedupe_discoveries(disc))
    good, _ = st.normalize_status_events(raw)
    assert rows_of_spark(metrics) == rows_of_spark(st.crawl_metrics(good))


def test_latency_quantiles_within_rank_error(spark):
    import bisect

    base = data_dir("sf0.01")
    good, _ = st.normalize_status_events(read_table(spark, base, "status_events"))
    got = {r["host"]: r for r in st.fetch_latency_quantiles(good).collect()}
    rows = good.select("url", "host", "status", "ts").collect()
    first_seen, fetches, host_of = {}, {}, {}
    for r in rows:
        host_of[r["url"]] = r["host"]
        if r["status"] == "NEW":
            first_seen[r["url"]] = min(first_seen.get(r["url"], r["ts"]), r["ts"])
        elif r["status"] == "FETCHED":
            fetches.setdefault(r["url"], []).append(r["ts"])
    per_host = {}
    for u, t0 in first_seen.items():
        after = [t for t in fetches.get(u, []) if t >= t0]
        if after:
            per_host.setdefault(host_of[u], []).append((min(after) - t0).total_seconds())
    assert set(per_host) == set(got)
    for h, lat in per_host.items():
        lat.sort()
        n = len(lat)
        assert got[h]["urls"] == n
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s")):
            lo = bisect.bisect_left(lat, got[h][col] - 1e-6)
            hi = bisect.bisect_right(lat, got[h][col] + 1e-6)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            good, _ = st.normalize_status_events(read_table(spark, base, "status_events"))
            out.append((rows_of_spark(st.apply_status_events(read_table(spark, base, "frontier"), good)),
                        rows_of_spark(st.dedupe_discoveries(good.filter(F.col("status") == "NEW")))))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_stream_job_goes_on_in_its_run_folder(spark, tmp_path):
    from trawl.sources.snapshots import SnapshotStore

    def arrive(*rows):
        events = [(u, s, dt.datetime(2024, 1, 1, h), i, "fetch") for u, s, h, i in rows]
        spark.createDataFrame(events, STATUS_EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "status_events.parquet"))

    run = str(tmp_path / "run")
    arrive(("http://a/", "DISCOVERED", 1, 1), ("http://a/", "FETCHED", 2, 2))
    first = status_stream.crawl_metrics(spark, str(tmp_path), run)
    assert first.count() == 2
    arrive(("http://a/", "ERROR", 0, 3), ("http://a/", "FETCHED", 2, 2))  # late, and delivered again
    found = status_stream.crawl_metrics(spark, str(tmp_path), run).collect()
    assert sum(r.events for r in found) == 3 and SnapshotStore(spark, f"{run}/metrics").versions() == [0, 1]


def test_a_late_discovery_changes_only_what_is_kept_after_it(spark, tmp_path):
    from trawl.sources.snapshots import SnapshotStore

    def arrive(*rows):
        events = [("http://a/", "DISCOVERED", dt.datetime(2024, 1, day, 0, minute), seq, "parse") for seq, day, minute in rows]
        spark.createDataFrame(events, STATUS_EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "status_events.parquet"))

    run = str(tmp_path / "run")
    arrive((1, 1, 0), (2, 3, 30), (3, 5, 0))
    assert {r.seq for r in status_stream.dedupe_discoveries(spark, str(tmp_path), run).collect()} == {1, 2, 3}
    # An event that is made up for the test and would be kept if a later batch still read the days before its own.
    unread = spark.createDataFrame([(9, "http://a/", dt.datetime(2024, 1, 1, 2))], "seq bigint, url string, ts timestamp")
    unread.write.mode("append").parquet(f"{run}/discoveries/day=2024-01-01")
    arrive((4, 3, 0), (3, 5, 0), (5, 5, 59))  # late, delivered again, and too soon
    assert {r.seq for r in status_stream.dedupe_discoveries(spark, str(tmp_path), run).collect()} == {1, 3, 4}
    assert SnapshotStore(spark, f"{run}/kept").versions() == [0, 1]


def test_metrics_keep_only_what_they_count(spark, tmp_path):
    status_stream.crawl_metrics(spark, data_dir("sf0.001"), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "events")).columns == ["seq", "url", "status", "ts", "day"]
