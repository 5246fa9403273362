"""Word counts of a growing corpus, kept current while captures arrive.

The newest capture of a URL replaces its older ones. A batch therefore adds the terms of its pages and takes away
those of the pages they replace; what was counted for each page is kept for that. Sums don't depend on
their order, so any split into batches ends with the same counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import content as C
from trawl.session import cut, job_dir, tune
from trawl.sources.snapshots import SnapshotStore
from trawl.streaming.common import latest_before, run_until_caught_up, stream_table

#: Runs of letters and digits that count as terms; a regular expression.
TERMS = r"[\p{L}\p{Nd}]{3,}"


@dataclass
class CorpusCounts:
    """The stores of one run, each with a version for each batch.

    ``counts``: term, pages, occurrences. ``totals``: pages with text. ``current``: the newest capture of each url.
    ``terms``: what each batch added for its pages.
    """

    counts: SnapshotStore
    totals: SnapshotStore
    current: SnapshotStore
    terms: SnapshotStore

    @staticmethod
    def under(spark: SparkSession, run: str) -> CorpusCounts:
        return CorpusCounts(*(SnapshotStore(spark, f"{run}/{name}") for name in ("counts", "totals", "current", "terms")))


def page_terms(captures: DataFrame) -> DataFrame:
    """How often each term occurs on each page, whatever its length: capture_id, term, n."""
    pages = C.page_elements(C.admitted_pages(captures, keep=(), limited=False))
    terms = pages.select("capture_id", F.explode(F.regexp_extract_all(F.lower(C.body_text_col()), F.lit(TERMS), F.lit(0))).alias("term"))
    return terms.groupBy("capture_id", "term").agg(F.count(F.lit(1)).alias("n"))


def count_corpus(spark: SparkSession, captures: DataFrame, run: str) -> CorpusCounts:
    """Keep the counts current from a stream of captures. Called again with the same folder, it goes on where it stopped."""
    stores = CorpusCounts.under(spark, run)
    order = F.struct("fetched_at", "capture_id")

    def before(store: SnapshotStore, batch_id: int) -> DataFrame | None:
        version = latest_before(store, batch_id)
        return None if version is None else store.read(version=version)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in stores.counts.versions():
            return
        known = before(stores.current, batch_id)
        arrived = batch.groupBy("url").agg(F.max(order).alias("new"))
        if known is None:
            arrived = arrived.withColumn("old", F.lit(None).cast(arrived.schema["new"].dataType))
        else:
            arrived = arrived.join(known.select("url", F.struct("fetched_at", "capture_id").alias("old")), "url", "left")
        arrived = cut(arrived.where("old IS NULL OR new > old").select("url", "new", "old.capture_id"), "corpus-arrived")
        latest = arrived.select("url", "new.*")
        if known is not None:
            latest = known.join(arrived, "url", "left_anti").unionByName(latest)
        added = page_terms(batch.join(arrived.select("new.capture_id"), "capture_id", "left_semi"))
        stores.terms.publish(added, version=batch_id)
        added = stores.terms.read(version=batch_id)
        changes = [added.select("term", F.lit(1).alias("pages"), F.col("n").alias("occurrences"))]
        with_text = [added.select("capture_id").distinct().select(F.lit(1).alias("pages"))]
        earlier = [stores.terms.read(version=v) for v in stores.terms.versions() if v < batch_id]
        if earlier:
            gone = reduce(DataFrame.union, earlier).join(arrived.select("capture_id"), "capture_id", "left_semi")
            gone = cut(gone, "corpus-replaced")
            changes += [gone.select("term", F.lit(-1), -F.col("n")), before(stores.counts, batch_id)]
            with_text += [gone.select("capture_id").distinct().select(F.lit(-1)), before(stores.totals, batch_id)]
        stores.current.publish(latest, version=batch_id)
        stores.totals.publish(reduce(DataFrame.union, with_text).agg(F.coalesce(F.sum("pages"), F.lit(0)).alias("pages")), version=batch_id)
        counts = reduce(DataFrame.union, changes).groupBy("term").agg(F.sum("pages").alias("pages"), F.sum("occurrences").alias("occurrences"))
        stores.counts.publish(counts.where("pages > 0"), version=batch_id)

    run_until_caught_up(captures, handle, f"{run}/checkpoint")
    return stores


def corpus_statistics(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """On how many current pages each term occurs, and how often, with the captures read as a stream.

    With the run folder of an earlier call, only captures that have arrived since are read.
    """
    tune(spark)
    stores = count_corpus(spark, stream_table(spark, base, "captures"), run or job_dir(spark, "corpus_statistics"))
    if stores.counts.current() is None:
        return spark.createDataFrame([], "term string, pages bigint, occurrences bigint")
    return stores.counts.read()
