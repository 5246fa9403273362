"""Keep a search index current: one document for each URL, replaced only where something changed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.text import is_blank, strip_ws
from trawl.functions.urls import document_id, normalize_url
from trawl.operators import content as C
from trawl.operators import discovery as dv
from trawl.operators import urlrules as ur
from trawl.operators.frontier import ts_lit
from trawl.plans.document_jobs import outcomes_of
from trawl.plans.graph_jobs import newest
from trawl.session import cut, job_dir, tune
from trawl.sources.snapshots import SnapshotStore
from trawl.sources.tables import read_table

#: Fields of the index, and the document column or page metadata key that each is filled from.
INDEX_FIELDS = {"document_id": "document_id", "title": "title", "text": "text", "method": "method", "reason": "reason"}

DEFAULT_SINCE = datetime(2024, 1, 24, tzinfo=timezone.utc)


def parser_title(metadata: str = "metadata") -> Column:
    """The first title of the page metadata that isn't blank, trimmed."""
    titles = F.transform(F.col(metadata)["parse.title"], strip_ws)
    return F.get(F.filter(titles, lambda t: t != ""), 0)


def page_documents(captures: DataFrame) -> DataFrame:
    """The document of each capture, with fallback text where extraction failed.

    Columns: url, capture_id, document_id, title, text, method, reason, metadata.
    """
    company = C.first_meta("company_id")
    about = captures.select("capture_id", "metadata", parser_title().alias("parser_title"),
                            document_id(F.when(~is_blank(company), company), normalize_url("url")).alias("document_id"))
    return outcomes_of(captures).join(about, "capture_id").withColumn("title", F.coalesce("parser_title", "title")).drop("parser_title")


def map_fields(documents: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """``url`` and the index fields. A source that is no column is looked up in ``metadata``, of which the first value counts."""
    return documents.select("url", *(
        (F.col(source) if source in documents.columns else C.first_meta(source)).alias(field) for field, source in mapping.items()))


def _digest(index: DataFrame) -> Column:
    """Stands for all fields of a document; nulls are equal to each other and to nothing else."""
    return F.sha2(F.to_json(F.struct(*sorted(index.columns)), {"ignoreNullFields": "false"}), 256)


def update_index(store: SnapshotStore, documents: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Bring the index in ``store`` up to date with ``documents``, one for each ``url``, and tell what was done.

    Returns ``url``, ``action`` ('insert', 'update' or 'unchanged') and the index fields. Documents of other URLs stay. The whole
    index is written as a new version; if nothing changed, none is written. Old and new documents are compared by
    digests, so old texts aren't moved for it.
    """
    new = cut(map_fields(documents, mapping or INDEX_FIELDS), "index-documents")
    if store.current() is None:
        store.publish(new.limit(0))
    old = store.read()
    known = old.select("url", _digest(old).alias("old"))
    changes = new.withColumn("new", _digest(new)).join(known, "url", "left")
    action = F.when(F.col("old").isNull(), "insert").when(F.col("old") == F.col("new"), "unchanged").otherwise("update")
    changes = cut(changes.select("url", action.alias("action"), *new.columns[1:]), "index-changes")
    if not changes.where("action != 'unchanged'").isEmpty():
        store.publish(old.join(changes.select("url"), "url", "left_anti").unionByName(changes.drop("action")))
    return changes


def update_search_index(spark: SparkSession, base: str, since: datetime = DEFAULT_SINCE, mapping: dict[str, str] | None = None) -> DataFrame:
    """What to insert, update or leave in an index of pages captured before ``since``, now that later captures are there.

    Only answers with status 2xx are indexed. Pages whose extraction failed are indexed with the text there is.
    """
    tune(spark)
    captures = read_table(spark, base, "captures").where("http_status BETWEEN 200 AND 299")
    store = SnapshotStore(spark, f"{job_dir(spark, 'update_search_index')}/index")
    for captured in (F.col("fetched_at") < ts_lit(since), F.col("fetched_at") >= ts_lit(since)):
        latest = newest(captures.where(captured)).select("capture_id")
        changes = update_index(store, page_documents(captures.join(latest, "capture_id", "left_semi")), mapping)
    return changes


def removals(captures: DataFrame, url_rules: DataFrame, robots: DataFrame) -> DataFrame:
    """Indexed URLs whose document has to leave, and the first reason that applies.

    A URL is indexed if it ever answered with status 2xx. It leaves if its newest answer says that it is 'gone' (404, 410) or
    has 'moved' (3xx but 304), or if the URL 'rules' or its host's 'robots' file forbid it. Other errors may pass, so
    they remove nothing. Columns: url, document_id (of the newest 2xx capture), reason.
    """
    company = C.first_meta("company_id")
    indexed = F.when(F.col("http_status").between(200, 299), F.struct("fetched_at", "capture_id"))
    urls = captures.select("url", "http_status", "fetched_at", "capture_id", F.when(~is_blank(company), company).alias("company")).groupBy("url").agg(
        F.max_by("http_status", F.struct("fetched_at", "capture_id")).alias("status"), F.max(indexed).alias("indexed"), F.max_by("company", indexed).alias("company"))
    urls = cut(urls.where(F.col("indexed").isNotNull()).drop("indexed"), "indexed-urls")
    by_rules = ur.filter_url_rules(urls, url_rules).select("url", F.col("allowed").alias("by_rules"))
    by_robots = dv.apply_robots(urls, robots).select("url", F.col("allowed").alias("by_robots"))
    status = F.col("status")
    reason = (F.when(status.isin(404, 410), "gone").when(status.between(300, 399) & (status != 304), "moved")
              .when(~F.col("by_rules"), "rules").when(~F.col("by_robots"), "robots"))
    found = urls.join(by_rules, "url").join(by_robots, "url").withColumn("reason", reason).where(F.col("reason").isNotNull())
    return found.select("url", document_id(F.col("company"), normalize_url("url")).alias("document_id"), "reason")


def index_removals(spark: SparkSession, base: str) -> DataFrame:
    """Remove documents whose page is gone, has moved or may no longer be crawled; tells which and why.

    The index without them is written as a new version.
    """
    tune(spark)
    captures = read_table(spark, base, "captures")
    latest = newest(captures.where("http_status BETWEEN 200 AND 299")).select("capture_id")
    store = SnapshotStore(spark, f"{job_dir(spark, 'index_removals')}/index")
    store.publish(map_fields(page_documents(captures.join(latest, "capture_id", "left_semi")), INDEX_FIELDS))
    leaving = cut(removals(captures, read_table(spark, base, "url_rules"), read_table(spark, base, "robots")), "index-removals")
    store.publish(store.read().join(leaving, "url", "left_anti"))
    return leaving
