"""Iterative work on link graphs: where pointers lead, and how important pages are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.session import cut

#: Rounds of the rank iteration between two written tables.
ROUNDS_PER_WRITE = 8


def follow_pointers(pointers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each ``key`` ends that points to one other key, ``to``.

    Every round joins each path to the path that begins where it has got to, so the steps covered
    double. A path that has ended leaves the join. Returns ``(ended, endless)``:
    ``key``, ``end``, ``hops`` for paths that reach a key which points nowhere, and for all others
    ``key``, ``to`` (a key of the cycle they run into) and ``least``, the least key on the path so far.
    """
    moving = cut(pointers.select("key", "to", F.lit(1).cast("bigint").alias("hops"), F.col("key").alias("least")), "pointers")
    ended, steps, before = [], 1, None
    while left := moving.count():
        # The end of a long path is a shorter path. So if none ended in a round, none will, and the keys left are those
        # on endless paths: after as many steps as there are keys, all have met their cycle.
        if left == before and steps >= left:
            break
        before = left
        known = [e.select("key", "to", "hops", "least", F.lit(True).alias("done")) for e in ended]
        known = reduce(DataFrame.union, known, moving.withColumn("done", F.lit(False)))
        further = known.select(F.col("key").alias("to"), F.col("to").alias("next"), F.col("hops").alias("more"),
                               F.col("least").alias("least_next"), "done")
        moved = cut(moving.join(further, "to", "left").select(
            "key", F.coalesce("next", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.least("least", "least_next").alias("least"), F.coalesce("done", F.lit(True)).alias("done")), "pointers")
        ended.append(moved.where("done").drop("done"))
        moving = moved.where("NOT done").drop("done")
        steps *= 2
    ended = reduce(DataFrame.union, ended, moving.limit(0))
    return ended.select("key", F.col("to").alias("end"), "hops"), moving.select("key", "to", "least")


def final_targets(pointers: DataFrame) -> DataFrame:
    """Follow pointers from each ``key`` to its end: ``key``, ``end``, ``hops``, ``cyclic``.

    ``pointers`` has one row for each key; a null ``to``, or one equal to the key, points nowhere. A path that enters a
    cycle of several keys ends at the least key of the cycle; ``hops`` then counts the steps until it first meets the cycle.
    """
    pointing = pointers.where("to != key")
    ended, endless = follow_pointers(pointing)
    # After at least as many steps as there are endless paths, exactly the keys of cycles are reached.
    ring = endless.select(F.col("to").alias("key")).distinct().join(endless.select("key", "least"), "key")
    ring = cut(ring, "cycles")
    lead_in = pointing.join(endless.select("key"), "key", "left_semi").join(ring.select("key"), "key", "left_anti")
    entered, _ = follow_pointers(lead_in)
    entered = entered.join(ring.select(F.col("key").alias("end"), "least"), "end").select("key", F.col("least").alias("end"), "hops")
    cyclic = entered.union(ring.select("key", "least", F.lit(0).cast("bigint"))).withColumn("cyclic", F.lit(True))
    found = ended.withColumn("cyclic", F.lit(False)).union(cyclic)
    return pointers.select("key").join(found, "key", "left").select(
        "key", F.coalesce("end", "key").alias("end"), F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        F.coalesce("cyclic", F.lit(False)).alias("cyclic"))


def link_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Rank nodes by the links that lead to them: ``url``, ``rank``, ``inlinks``. Ranks sum to 1.

    ``nodes`` has distinct ``url`` values, ``edges`` distinct pairs ``src``, ``dst`` of them, none from a node to itself. A random
    reader follows a link with probability ``damping``, else goes anywhere; from a page without links they
    also go anywhere. Because both jumps reach all pages alike, ranks are in proportion to values that need no
    total in between: a page's value is one, plus ``damping`` times its share of the value of each page that links to it.
    Only pages with links of their own take part in the rounds. Values only grow, and the rounds end when all
    later ones together would add less than ``tolerance`` of the whole.
    """
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    shares = cut(edges.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("out")).alias("share")), "rank-shares")
    sources = shares.select("src").distinct()
    inner = cut(shares.join(sources.select(F.col("src").alias("dst")), "dst", "left_semi").select("src", "dst", "share"), "rank-inner")
    values = sources.select(F.col("src").alias("url"), F.lit(1.0).alias("value"))
    size = nodes.count()
    while True:
        for _ in range(ROUNDS_PER_WRITE):
            sent = values.join(inner, values["url"] == inner["src"]).select(
                F.col("dst").alias("url"), (F.col("value") * F.col("share")).alias("value"), F.lit(0.0).alias("before"))
            own = values.select("url", F.lit(1.0).alias("value"), F.col("value").alias("before"))
            values = sent.union(own).groupBy("url").agg(F.sum("value").alias("value"), F.sum("before").alias("before"))
        values = cut(values, "rank-values")
        grown = values.agg(F.sum(F.col("value") - F.col("before"))).first()[0] or 0.0
        if grown * damping / (1 - damping) <= tolerance * size:
            break
    received = shares.join(values, shares["src"] == values["url"]).groupBy("dst").agg(
        F.sum(F.col("value") * F.col("share")).alias("received"), F.count(F.lit(1)).alias("inlinks"))
    ranked = cut(nodes.join(received, nodes["url"] == received["dst"], "left").select(
        "url", (1 + F.coalesce("received", F.lit(0.0))).alias("value"), F.coalesce("inlinks", F.lit(0)).alias("inlinks")), "rank-values")
    total = ranked.agg(F.sum("value")).first()[0] or 1.0
    return ranked.select("url", (F.col("value") / total).alias("rank"), "inlinks")
