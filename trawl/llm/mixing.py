"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that repeats at
most ``max_repeats`` times. A document's virtual finish time is the number of
words its source has sent up to and including it, divided by the source's
weight. Sending documents in order of finish time serves every source by its
weight; the mix ends where the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm.ordering import totals_before
from trawl.session import cut

#: Finish times are summed over so many ranges before one of them is searched for the end of the mix.
FINISH_RANGES = 1000


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; a null text has none."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources by code point, null last. One row for each source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % 3 + 1)


def mix_sources(docs: DataFrame, size: Column, max_repeats: int = 3, seed: int = 0, weigh=cycling_weights,
                budget: int | None = None) -> DataFrame:
    """Add ``mixed``, how often and when the mix takes each row, to the rows of ``docs``.

    Returns ``row`` (the whole input row) and ``mixed``: ``size``, ``source_size``,
    ``target`` (words the source should give), ``copies`` (0 to ``max_repeats``),
    ``finish`` (virtual finish time of the first copy) and ``lap`` (time between copies). The budget is the
    size of all rows unless given. ``weigh`` adds ``weight`` to a table of
    sources; a source never gives more than ``max_repeats`` times its size, and
    the others share the rest by weight.

    Equal rows share one place in the order and are taken alike. Rows without
    source are a source of their own. Empty texts take no words. An empty table
    gives an empty result.
    """
    content = [F.col(c).cast("string") for c in ("doc_id", "text") if c in docs.columns]
    rows = docs.select(F.struct("*").alias("row"), F.col("source"), size.alias("size"),
                       F.xxhash64(F.lit(seed), *content, size).alias("place"))
    places = cut(rows.groupBy("source", "place").agg(F.sum("size").alias("size")), "mixing-places")

    sources = weigh(places.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("places")))
    sources = cut(_with_targets(sources, max_repeats, budget), "mixing-sources")

    # A source of n places has about sqrt(n) ranges of sqrt(n) places, so neither sort is long.
    n_ranges = F.ceil(F.sqrt("places"))
    share = F.shiftrightunsigned("place", 32) / F.lit(float(1 << 32))
    queued = places.join(sources, places["source"].eqNullSafe(sources["source"])).select(
        places["source"], "place", "size", "source_size", "weight", "target", (share * n_ranges).cast("int").alias("part"))
    before = totals_before(queued, "part", "size", ["source"]).withColumnsRenamed({"source": "of", "part": "at"})
    so_far = F.sum("size").over(Window.partitionBy("source", "part").orderBy(_unsigned("place")))
    queued = queued.withColumn("so_far", so_far).join(
        before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    queued = cut(queued.select(
        "source", "place", "size", "source_size", "weight", "target",
        ((F.col("before") + F.col("so_far")) / F.col("weight")).alias("finish"),
        (F.col("source_size") / F.col("weight")).alias("lap")), "mixing-queues")

    last = _last_finish(queued, max_repeats, budget)
    copies = sum(((F.col("finish") + i * F.col("lap")) <= last).cast("int") for i in range(max_repeats))
    taken = queued.select(F.col("source").alias("of"), F.col("place").alias("at"), "source_size", "target",
                          copies.alias("copies"), "finish", "lap")
    return rows.join(taken, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))).select(
        "row", F.struct("size", "source_size", "target", "copies", "finish", "lap").alias("mixed"))


def _unsigned(place: str) -> Column:
    """Sort key that orders a bigint by its unsigned value, as the ranges do."""
    return F.col(place).bitwiseXOR(F.lit(-(1 << 63)))


def _with_targets(sources: DataFrame, max_repeats: int, budget: int | None) -> DataFrame:
    """Words each source should give: its weight times a common level, but at most ``max_repeats`` times its size.

    What all sources give at a level is the least, over k, of a line: the k sources that are
    used up first give all they can, the others their weight times the level. The level that
    meets the budget is therefore the largest at which one of these lines does.
    """
    most = F.col("source_size") * max_repeats
    everything = Window.partitionBy(F.lit(0))
    first_used_up = everything.orderBy(most / F.col("weight"), "source")
    before = first_used_up.rowsBetween(Window.unboundedPreceding, -1)
    total = F.lit(budget) if budget is not None else F.sum("source_size").over(everything)
    line = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = sources.withColumn("line", line)
    return levels.withColumn("level", F.max("line").over(everything)).withColumn(
        "target", F.least(most.cast("double"), F.col("weight") * F.col("level"))).drop("line", "level")


def _last_finish(queued: DataFrame, max_repeats: int, budget: int | None) -> Column:
    """The finish time at which the running total over all sources reaches the budget."""
    copies = queued.select("size", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("i"),
                           "finish", "lap").select("size", (F.col("finish") + F.col("i") * F.col("lap")).alias("finish"))
    total, last = queued.agg(F.sum("size"), F.max(F.col("finish") + (max_repeats - 1) * F.col("lap"))).first()
    budget = budget if budget is not None else total
    if not total or not budget:
        return F.lit(0.0)
    copies = copies.withColumn("range", (F.col("finish") / F.lit(last) * FINISH_RANGES).cast("int"))
    reached = 0
    for number, words in sorted(tuple(r) for r in copies.groupBy("range").agg(F.sum("size")).collect()):
        if reached + words > budget:
            so_far = F.sum("size").over(Window.partitionBy("range").orderBy("finish"))
            within = copies.where(F.col("range") == number).withColumn("so_far", so_far)
            found = within.where(F.col("so_far") <= budget - reached).agg(F.max("finish")).first()[0]
            return F.lit(found if found is not None else last * number / FINISH_RANGES * (1 - 1e-12))
        reached += words
    return F.lit(float(last))
