"""Crawls over captured responses: one full round with its documents, and rounds until nothing is due."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.text import is_blank, strip_ws
from trawl.functions.urls import host_of, resolve_url
from trawl.operators import content as C
from trawl.operators import discovery as dv
from trawl.operators import status as st
from trawl.operators import urlrules as ur
from trawl.operators.frontier import DEFAULT_NOW, FRONTIER_COLUMNS, claim_batch, claim_due, due_urls, ts_lit
from trawl.plans.document_jobs import extract_documents_of, index_layout, prefer_rendered_of
from trawl.plans.graph_jobs import newest
from trawl.plans.index_jobs import page_documents
from trawl.plans.link_jobs import all_links
from trawl.session import cut, job_dir, tune
from trawl.sources.snapshots import SnapshotStore
from trawl.sources.tables import read_table


def fetch_outcome(http_status: Column) -> Column:
    """The status that a response gives its URL; no response is an error."""
    return (F.when(http_status.between(200, 299), F.lit("FETCHED"))
            .when(http_status.between(300, 399), F.lit("REDIRECT")).otherwise(F.lit("ERROR")))


@dataclass
class Responses:
    """What fetching any URL brings: its ``outcomes`` (url, outcome) and the acceptable URLs it leads to, ``edges`` (url, next)."""

    outcomes: DataFrame
    edges: DataFrame

    @staticmethod
    def of(captures: DataFrame, accepted: Callable[[Column], Column]) -> Responses:
        """From the newest capture of each URL. Every page is parsed once, however many rounds follow.

        A fetched page leads to all its links, a redirect to its Location.
        """
        current = newest(captures.withColumn("location", C.first_meta("Location")), "http_status", "location")
        current = cut(current.select("url", "capture_id", fetch_outcome(F.col("http_status")).alias("outcome"), "location"), "crawl-responses")
        fetched = captures.join(current.where("outcome = 'FETCHED'").select("capture_id"), "capture_id", "left_semi")
        moved = current.where((F.col("outcome") == "REDIRECT") & ~is_blank("location")).select(
            "url", resolve_url(strip_ws("url"), strip_ws("location")).alias("next"))
        edges = all_links(fetched).select(F.col("src_url").alias("url"), F.col("dst_url").alias("next")).union(moved)
        edges = cut(edges.where(~is_blank("next")).distinct(), "crawl-links")
        # Each target is judged once, and only after it was written: rules would otherwise repeat the link resolution.
        targets = edges.select("next").distinct()
        return Responses(current.select("url", "outcome"), cut(edges.join(targets.where(accepted(F.col("next"))), "next").select("url", "next"), "crawl-links"))


def linked(fetched: DataFrame, edges: DataFrame) -> DataFrame:
    """What pages lead to (``url``), one deeper than the shallowest page that links there (``depth``; a null one is 0)."""
    found = fetched.join(edges, "url").select(strip_ws("next").alias("url"), (F.coalesce("depth", F.lit(0)) + 1).alias("depth"))
    return found.groupBy("url").agg(F.min("depth").cast("int").alias("depth"))


def new_rows(found: DataFrame, queue: DataFrame, now: datetime, max_depth: int) -> DataFrame:
    """Queue rows, due at once, for found URLs that are not too deep and not in the queue, compared trimmed."""
    found = found.where(F.col("depth") <= max_depth).join(queue.select(strip_ws("url").alias("url")), "url", "left_anti")
    return found.select(
        "url", F.lit("NEW").alias("status"), ts_lit(now).alias("nextfetchdate"), F.lit(None).cast("string").alias("metadata"),
        F.lit(0).alias("bucket"), host_of("url", unknown="unknown").alias("host"), "depth", F.lit(None).cast("timestamp").alias("claimed_at"))


def crawl(queue: DataFrame, responses: Responses, run: str, now: datetime = DEFAULT_NOW, max_depth: int = 2) -> SnapshotStore:
    """Fetch all due URLs, queue what they lead to, and repeat until nothing is due.

    The queue is written after each round, as a version of the returned store; ``round`` tells which round fetched a
    row. A queue row is fetched once at most and depth is limited, so the crawl ends on any graph. A run folder that
    holds rounds already is continued after its last one.
    """
    store = SnapshotStore(queue.sparkSession, f"{run}/queue")
    store.publish(queue.select(*FRONTIER_COLUMNS, F.lit(None).cast("int").alias("round")), version=0)
    while True:
        number, queue = store.current() + 1, store.read()
        due = due_urls(queue, now)
        if due.isEmpty():
            return store
        answers = due.select("url").join(responses.outcomes, "url", "left").select("url", F.coalesce("outcome", F.lit("ERROR")).alias("outcome"))
        updated = queue.join(answers, "url", "left").select(
            "url", F.coalesce("outcome", "status").alias("status"), *[c for c in FRONTIER_COLUMNS if c not in ("url", "status")],
            F.when(F.col("outcome").isNotNull(), F.lit(number)).otherwise(F.col("round")).alias("round"))
        new = new_rows(linked(due.select("url", "depth"), responses.edges), queue, now, max_depth).withColumn("round", F.lit(None).cast("int"))
        store.publish(updated.unionByName(new), version=number)


def full_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The final queue of a crawl that runs until nothing is due any more."""
    tune(spark)
    responses = Responses.of(read_table(spark, base, "captures"), ur.url_filters(read_table(spark, base, "url_rules")))
    store = crawl(read_table(spark, base, "frontier"), responses, job_dir(spark, "full_crawl"))
    return store.read().select("url", "status", "depth", "round")


def crawl_round_of(spark: SparkSession, base: str, frontier: DataFrame, captures: DataFrame, now: datetime = DEFAULT_NOW,
                   n: int | None = None, max_depth: int = 2) -> dict[str, DataFrame]:
    """Claim, resolve, extract, index, discover and merge statuses into the next frontier.

    All due URLs are claimed, or the first ``n``. Links of fetched pages and targets of redirects join the queue one deeper
    than the page they were found on; pages that a sitemap lists, at depth 1. Fetched pages without enough text are
    indexed with the text there is. Returns the claimed ``batch``, the indexed ``documents``, the fetch ``events`` and the
    next ``frontier``, each written under the run folder.
    """
    run = job_dir(spark, "crawl_round")
    batch, claimed = claim_due(frontier, now) if n is None else claim_batch(frontier, n=n, now=now)
    store = SnapshotStore(spark, f"{run}/frontier")
    store.publish(claimed.select(*FRONTIER_COLUMNS), version=0)
    claimed = store.read()
    fetching = claimed.where("status = 'FETCHING'").select("url", "depth")

    # Only narrow columns choose the responses; bodies are joined by capture afterwards.
    located = captures.withColumn("location", C.first_meta("Location")).join(fetching.select("url"), "url", "left_semi")
    answers = fetching.join(newest(located, "http_status", "location"), "url", "left")
    answers = cut(answers.withColumn("outcome", fetch_outcome(F.col("http_status"))), "round_answers")
    fetched = captures.join(answers.where("outcome = 'FETCHED'").select("capture_id"), "capture_id", "left_semi")
    dec = C.decode_bodies(fetched.withColumn("content_type", C.first_meta("Content-Type")), keep=("url", "content_type", "metadata", "fetched_at"))
    chosen = prefer_rendered_of(dec.select("capture_id", "url", "html"), read_table(spark, base, "rendered"))
    dec = dec.drop("html").join(chosen.select("capture_id", "html"), "capture_id")
    admitted = C.admit_pages(dec, limited=False).where("reason IS NULL").select("capture_id", "url", "metadata", "fetched_at", "html", "clean")
    pages = cut(C.page_elements(admitted, keep_html=False), "round_pages")

    documents = cut(index_layout(extract_documents_of(spark, base, pages)), "round_documents")
    others = page_documents(fetched.join(documents.select("url"), "url", "left_anti")).select(
        "url", "document_id", "title", "text", F.to_json(F.struct(F.lit("fallback").alias("method"), "reason")).alias("extraction_metadata"))
    index = SnapshotStore(spark, f"{run}/index")
    index.publish(documents.unionByName(others, allowMissingColumns=True))

    moved = answers.where((F.col("outcome") == "REDIRECT") & ~is_blank("location")).select(
        "url", resolve_url(strip_ws("url"), strip_ws("location")).alias("next"))
    edges = dv.outlinks(pages, cap=None).select(F.col("src_url").alias("url"), F.col("dst_url").alias("next")).union(moved)
    listed, _ = dv.sitemap_urls(read_table(spark, base, "sitemaps"))
    found = linked(fetching, edges).union(listed.where("kind = 'url'").select("loc", F.lit(1)))
    found = cut(found.where(~is_blank("url")).groupBy("url").agg(F.min("depth").alias("depth")), "round_found")
    found = found.where(ur.url_filters(read_table(spark, base, "url_rules"))(F.col("url")))

    outcomes = answers.select("url", F.col("outcome").alias("status"), ts_lit(now).alias("ts"), F.xxhash64("url").alias("seq"), F.lit("fetch").alias("stage"))
    events, _ = st.normalize_status_events(outcomes, dedupe=False)
    following = st.apply_status_events(claimed, events).select(*FRONTIER_COLUMNS)
    store.publish(following.unionByName(new_rows(found, claimed, now, max_depth)), version=1)
    return {"batch": batch, "documents": index.read(), "events": events, "frontier": store.read()}


def crawl_round(spark: SparkSession, base: str) -> DataFrame:
    """The frontier after one crawl round over all due URLs."""
    tune(spark)
    return crawl_round_of(spark, base, read_table(spark, base, "frontier"), read_table(spark, base, "captures"))["frontier"]
