"""Physical-plan checks: filters reach the scan, pages are parsed once, no pair-producing joins."""

import contextlib
import io

import pytest

from helpers import data_dir
from trawl.plans import document_jobs, frontier_jobs, link_jobs, page_jobs, status_jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_due_filter_is_pushed_to_the_scan(spark):
    p = plan_of(frontier_jobs.due_urls(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(status, [DISCOVERED,NEW])" in p
    assert "ReadSchema: struct<url:string,status:string,nextfetchdate:timestamp,host:string,depth:int>" in p


def test_fetch_plan_limits_each_host_before_the_shuffle(spark):
    p = plan_of(frontier_jobs.host_fetch_plan(spark, data_dir("sf0.01")))
    assert p.count("WindowGroupLimit") >= 2


def test_claim_is_a_global_top_k(spark):
    p = plan_of(frontier_jobs.claim_batch(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize("job", [page_jobs.body_text, page_jobs.emails, page_jobs.page_metadata,
                                 link_jobs.outlinks, page_jobs.host_document_stats])
def test_one_parse_per_page_job(spark, job):
    p = plan_of(job(spark, data_dir("sf0.01")))
    assert p.count("MapInArrow (") == 1
    scans = [line for line in p.splitlines() if line.startswith("ReadSchema: struct<capture_id")]
    assert scans and all("content:binary" in s and "http_status" not in s and "text:string" not in s for s in scans)


@pytest.mark.parametrize("job", [status_jobs.apply_status_events, link_jobs.apply_robots, link_jobs.url_domains,
                                 page_jobs.normalize_phones, document_jobs.prefer_rendered,
                                 link_jobs.link_indegree, status_jobs.fetch_latency_quantiles])
def test_no_pair_producing_joins(spark, job):
    p = plan_of(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
