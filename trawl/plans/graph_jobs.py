"""Jobs on the graph of captured pages: final addresses, page importance and broken links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.text import is_blank, strip_ws
from trawl.functions.urls import resolve_url
from trawl.operators import content as C
from trawl.operators import graph
from trawl.operators.frontier import due_filter, DEFAULT_NOW
from trawl.plans.link_jobs import all_links
from trawl.session import cut, tune
from trawl.sources.tables import read_table


def address(url: Column | str) -> Column:
    """A URL trimmed and without its fragment."""
    return F.regexp_replace(strip_ws(url), "(?s)#.*$", "")


def newest(captures: DataFrame, *columns: str, by: Column | None = None) -> DataFrame:
    """The newest capture of each url (latest fetched_at, then larger capture_id): ``url``, ``capture_id``, ``columns``.

    Only narrow columns should be asked for; a body is best joined afterwards by ``capture_id``. ``by`` is what counts as
    the url, the exact text unless given.
    """
    held = ["capture_id", *columns]
    found = captures.groupBy((F.col("url") if by is None else by).alias("url")).agg(
        F.max_by(F.struct(*held), F.struct("fetched_at", "capture_id")).alias("c"))
    return found.select("url", *(F.col(f"c.{c}").alias(c) for c in held))


def canonical_urls(spark: SparkSession, base: str) -> DataFrame:
    """Follow redirects and canonical links from each captured URL to the address it finally stands for."""
    tune(spark)
    captures = read_table(spark, base, "captures")
    located = captures.withColumn("location", C.first_meta("Location"))
    current = cut(newest(located, "http_status", "location", by=address("url")), "newest-captures")
    answered = current.where("http_status BETWEEN 200 AND 299").select("capture_id")
    pages = C.page_elements(C.admitted_pages(captures.join(answered, "capture_id", "left_semi"), keep=()))
    declared = pages.select("capture_id", C.page_metadata_cols()["canonical"].alias("canonical"))
    link = F.when(F.col("http_status").between(300, 399), F.col("location")).otherwise(F.col("canonical"))
    pointers = current.join(declared, "capture_id", "left").select(F.col("url").alias("key"), link.alias("link"))
    target = F.when(~is_blank("link"), address(resolve_url(F.col("key"), strip_ws("link"))))
    pointers = cut(pointers.select("key", F.when(~is_blank(target), target).alias("to")), "canonical-pointers")
    return graph.final_targets(pointers).select(F.col("key").alias("url"), F.col("end").alias("final_url"), "hops", "cyclic")


def page_links_graph_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank every known URL by the links that lead to it, so that important pages can be fetched first."""
    tune(spark)
    captures = read_table(spark, base, "captures")
    frontier = read_table(spark, base, "frontier").select(strip_ws("url").alias("url"), due_filter(DEFAULT_NOW).alias("due"))
    links = all_links(captures).select(strip_ws("src_url").alias("src"), strip_ws("dst_url").alias("dst"))
    links = cut(links.where(~is_blank("src") & ~is_blank("dst")).distinct(), "rank-links")
    found = links.select(F.col("dst").alias("url")).union(captures.select(strip_ws("url").alias("url"))).withColumn("due", F.lit(False))
    nodes = cut(frontier.union(found).where(~is_blank("url")).groupBy("url").agg(F.max("due").alias("due")), "rank-nodes")
    ranked = graph.link_rank(nodes.select("url"), links.where("src != dst"))
    return ranked.join(nodes, "url").select("url", "rank", "inlinks", "due")


def broken_links(spark: SparkSession, base: str) -> DataFrame:
    """Links on current pages whose target last answered with an error."""
    tune(spark)
    captures = read_table(spark, base, "captures")
    current = cut(newest(captures, "http_status", by=address("url")), "newest-captures")
    sources = captures.join(current.where("http_status BETWEEN 200 AND 299").select("capture_id"), "capture_id", "left_semi")
    links = all_links(sources).select(address("src_url").alias("src_url"), address("dst_url").alias("dst_url"))
    counted = links.groupBy("src_url", "dst_url").agg(F.count(F.lit(1)).alias("links"))
    failed = current.where("http_status >= 400").select(F.col("url").alias("dst_url"), "http_status")
    return counted.join(failed, "dst_url").select("src_url", "dst_url", "http_status", "links")
