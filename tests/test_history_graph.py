"""Periods, recrawl plans, pointers and ranks against plain loops over small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from trawl.operators import graph, history

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def test_status_periods_equal_a_replay(utc):
    rng = random.Random(1)
    rows = [("busy" if rng.random() < 0.6 else f"u{rng.randrange(9)}", rng.choice(["NEW", "FETCHED", "FETCHED", "fetched"]), at(rng.randrange(150)), i) for i in range(1500)]
    want = []
    for url in {r[0] for r in rows}:
        periods = []
        for _, status, ts, _ in sorted((r for r in rows if r[0] == url), key=lambda r: (r[2], r[3])):
            if not periods or periods[-1][0] != status:
                if periods:
                    periods[-1][2] = ts
                periods.append([status, ts, None, 0])
            periods[-1][3] += 1
        want += [(url, i, *p) for i, p in enumerate(periods)]
    events = utc.createDataFrame(rows, "url string, status string, ts timestamp, seq bigint")
    assert history.in_ranges(events, "url", "ts", "seq").where("url = 'busy'").select("range").distinct().count() > 3
    got = history.status_periods(events)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_recrawl_schedule_equals_a_replay(utc):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        status = rng.choice([200, 200, 200, 204, 304, 404, None])
        sha = rng.choice(["a", "b", None]) if status != 304 else None
        rows.append((i, "busy" if rng.random() < 0.6 else f"u{rng.randrange(60)}", at(rng.randrange(90_000)), status, sha))
    rows += [(9000, "once", at(5), 200, "a"), (9001, "twice", at(5), 200, "a"), (9002, "twice", at(5), 200, "b"), (9003, "failed", at(5), 500, "a")]
    want = []
    for url in {r[1] for r in rows}:
        body, changes, seen, last = None, 0, [], None
        for _, _, ts, status, sha in sorted((r for r in rows if r[1] == url), key=lambda r: (r[2], r[0])):
            fetched = status is not None and 200 <= status < 300 and sha is not None
            last = (ts, fetched or status == 304)
            if last[1]:
                seen.append(ts)
            if fetched:
                changes += body is not None and body != sha
                body = sha
        span = (seen[-1] - seen[0]).total_seconds() if seen else 0
        interval = 1800 if not last[1] else 86400 if not span else max(int(span // max(changes, 1)), 1)
        want.append((url, len(seen), changes, interval, last[0] + dt.timedelta(seconds=interval)))
    fetches = utc.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, http_status int, content_sha1 string")
    assert sorted(map(tuple, history.recrawl_schedule(fetches).collect())) == sorted(want)


def test_final_targets_equal_a_walk(spark):
    rng = random.Random(3)
    to = {f"n{i}": f"n{rng.randrange(80)}" for i in range(60)} | {f"c{i}": f"c{i + 1}" for i in range(40)}
    to |= {"self": "self", "none": None, "x": "y", "y": "x", "tail": "x", "longer": "tail"}
    want = []
    for key in to:
        path = [key]
        while (nxt := to.get(path[-1])) and nxt != path[-1] and nxt not in path:
            path.append(nxt)
        ring = path[path.index(nxt):] if nxt in path and nxt != path[-1] else []
        want.append((key, min(ring) if ring else path[-1], len(path) - (len(ring) or 1), bool(ring)))
    found = graph.final_targets(spark.createDataFrame(list(to.items()), "key string, to string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("edges", [
    [(0, 1), (1, 2), (2, 0), (2, 3), (4, 3), (5, 0)],  # a cycle, a dead end, pages without inlinks
    [(0, 1)], [], [(i, (i * 7 + k) % 40) for i in range(30) for k in (1, 3) if (i * 7 + k) % 40 != i]])
def test_link_rank_equals_power_iteration(spark, edges):
    n = 1 + max([5, *(max(e) for e in edges)])
    rank = [1 / n] * n
    out = [sum(s == i for s, _ in set(edges)) for i in range(n)]
    for _ in range(400):
        dead = sum(r for r, o in zip(rank, out, strict=True) if not o)
        rank = [0.15 / n + 0.85 * (sum(rank[s] / out[s] for s, d in set(edges) if d == v) + dead / n) for v in range(n)]
    nodes = spark.createDataFrame([(str(i),) for i in range(n)], "url string")
    links = spark.createDataFrame([(str(s), str(d)) for s, d in set(edges)], "src string, dst string")
    found = {r.url: r for r in graph.link_rank(nodes, links, tolerance=1e-6).collect()}
    assert len(found) == n
    for v in range(n):
        assert found[str(v)].rank == pytest.approx(rank[v], rel=1e-5)
        assert found[str(v)].inlinks == sum(d == v for _, d in set(edges))
