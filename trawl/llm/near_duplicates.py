"""Group near-duplicate texts by ProbMinHash over weighted five-word shingles.

Every shingle of a text is a Poisson process whose rate is how often the shingle
occurs. Each arrival goes to one of the signature's slots, and a slot keeps the
shingle that arrived first. Two texts agree in a slot with a probability equal
to their probability Jaccard similarity. A text is done once no further arrival
can be the first of any slot, which for long texts is soon.

Texts that agree in a whole band of slots share a bucket. Each is compared with
the text of the bucket that meets most others, then with the centres of the
largest groups that are still apart, never with all of the bucket. This joins
most groups at little cost. Where a bucket still holds several groups, an exact
join on rare shingles finds the links that are left. Two texts are linked if
their exact similarity reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm.prefix_join import candidates, unpack
from trawl.llm.textbytes import RollingHash, blocks, buffers, mix, words
from trawl.session import cut

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: At similarity 0.8, two texts agree in at least one of 20 bands of 5 slots with probability 0.9996.
BANDS, ROWS = 20, 5

#: Groups of one bucket whose centres are compared with every text of the bucket before the exact join.
CENTRES = 8

#: Bits of a key that tell whether its text is needed. Up to some ten million keys, few texts are kept by mistake.
MARK_BITS = 26

_HASH = RollingHash(seed=1, fold_case=True)
_STEP = np.uint64(0xD1342543DE82EF95)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, by text. A text of fewer than five words is one shingle."""
    data, at = buffers(texts)
    starts, ends, text = words(data, at)
    word = _HASH.ranges(_HASH.prefix(data), starts, ends)
    counts = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    left = counts[text] - (np.arange(len(text)) - first[text])  # words from this one to the end of its text
    rolled = np.zeros(len(word), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = np.flatnonzero(left > k)
        rolled[inside] = mix(rolled[inside] * _STEP + word[inside + k])
    whole = (left >= SHINGLE_WORDS) | (np.arange(len(text)) == first[text])
    text, rolled = text[whole], rolled[whole]
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (rolled[1:] != rolled[:-1])
    at = np.flatnonzero(new)
    return text[at], rolled[at], np.diff(np.append(at, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The shingle that arrives first in each slot, for ``n`` texts. Texts without shingles get zeros."""
    slots = BANDS * ROWS
    first = np.full(n * slots, np.inf)
    name = np.zeros(n * slots, np.uint64)
    time, state = np.zeros(len(text)), shingle.copy()
    while len(text):
        state = mix(state)
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        slot = text * slots + (mix(state ^ _STEP) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        name[slot[won]] = shingle[won]
        last = first.reshape(n, slots).max(axis=1)
        going = time < last[text]  # later arrivals of the others come too late for every slot
        text, shingle, weight, time, state = (x[going] for x in (text, shingle, weight, time, state))
    return name.reshape(n, slots)


def similarity(a: np.ndarray, count_a: np.ndarray, b: np.ndarray, count_b: np.ndarray) -> float:
    """Probability Jaccard similarity of two sets of weighted shingles. With equal weights it is plain Jaccard."""
    both, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    w, v = count_a[in_a].astype(float), count_b[in_b].astype(float)
    ratio, at = np.unique(v / w, return_inverse=True)
    low = np.cumsum(np.bincount(at, w)) + (count_a.sum() - w.sum())
    high = v.sum() - np.cumsum(np.bincount(at, v)) + (count_b.sum() - v.sum())
    return float((1 / (low[at] / w + high[at] / v)).sum())


def _key(text: Column) -> Column:
    """128 bits that stand for a text; null and empty are the same text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _ordered(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _bands(docs: DataFrame) -> DataFrame:
    """``key`` and one hash for each band of every distinct text with words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, shingle, weight = shingles(batch.column("text"))
            names = signatures(text, shingle, weight, batch.num_rows).reshape(-1, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), names.shape[:2]).copy()
            for k in range(ROWS):
                band = mix(band * _STEP + names[:, :, k])
            found = np.flatnonzero(np.bincount(text, minlength=batch.num_rows))
            flat = pa.array(band[found].view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * BANDS, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(found)), lists], ["key", "bands"])

    signed = docs.select("key", "text").mapInArrow(sign, "key binary, bands array<bigint>")
    return cut(signed.groupBy("key").agg(F.first("bands").alias("bands")), "near-signatures").select("key", F.explode("bands").alias("band"))


def _marks(keys: DataFrame) -> np.ndarray:
    """A bitmap of the first ``MARK_BITS`` bits of the keys; it takes 8 MB for any number of keys."""
    place = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("bigint")
    place = F.shiftright(place, 32 - MARK_BITS) + 1  # Spark counts the places of a bitmap from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in parts.toArrow().to_pylist():
        end = row["part"] * len(row["bits"])
        marks[end - len(row["bits"]) : end] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _packed(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and the packed shingles of the ``wanted`` keys' texts, and of the few others whose keys start alike.

    Other texts are left out where they are read, so texts are never shuffled. Every search round moves what is
    packed here, so 32 bits stand for a shingle, and counts are left out if all are one.
    """
    marks = _marks(wanted)

    def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
        start = buffers(batch.column("key"))[0].reshape(-1, 16)[:, :4].copy().view(">u4").ravel() >> np.uint32(32 - MARK_BITS)
        return batch.filter(pa.array((marks[start >> 3] >> (start & 7) & 1).astype(bool)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(map(marked, batches), "text"):
            text, shingle, weight = shingles(batch.column("text"))
            short = (shingle >> np.uint64(32)).astype("<u4")  # still in order within a text
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (short[1:] != short[:-1]))[: len(text)])
            weight = np.add.reduceat(weight, new) if len(new) else weight
            text, short = text[new], short[new]
            at = np.searchsorted(text, np.arange(batch.num_rows + 1)).tolist()
            spans = list(zip(at, at[1:], strict=False))
            parts = [[short[i:j].tobytes() for i, j in spans], [b"" if (weight[i:j] == 1).all() else weight[i:j].astype("<u4").tobytes() for i, j in spans]]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(p, pa.binary()) for p in parts)], ["key", "shingles", "counts"])

    texts = docs.select("key", "text").mapInArrow(pack, "key binary, shingles binary, counts binary")
    return cut(texts.groupBy("key").agg(F.first("shingles").alias("s"), F.first("counts").alias("c")), "near-shingles")


def _verified(packed: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` of keys whose texts are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("sa", "ca", "sb", "cb")]
            near = [similarity(*unpack(sa, ca), *unpack(sb, cb)) >= threshold for sa, ca, sb, cb in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    # Shingles are long rows and grow with the corpus, so they are never broadcast, however few there are.
    one, other = (packed.select(F.col("key").alias(x), F.col("s").alias(f"s{x}"), F.col("c").alias(f"c{x}")).hint("merge") for x in "ab")
    return cut(pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a binary, b binary"), "near-links")


def components(links: DataFrame) -> DataFrame:
    """The least ``key`` that each linked key is connected to, as ``label``.

    Every round merges each key into its least neighbour and keeps only the links between keys
    that are still apart. Keys are digests, so their order is random and the links dwindle fast.
    Each round is written and read again.
    """
    edges = cut(links.select("a", "b").distinct(), "near-edges")
    labels = edges.select(F.col("a").alias("key")).union(edges.select("b")).distinct().withColumn("label", F.col("key"))
    while True:
        both = edges.select(F.col("a").alias("key"), F.col("b").alias("near")).union(edges.select("b", "a"))
        into = cut(both.groupBy("key").agg(F.min("near").alias("near")).select("key", F.least("key", "near").alias("into")), "near-merges")
        one, other, label = (into.select(F.col("key").alias(x), F.col("into").alias(f"into_{x}")) for x in ("a", "b", "label"))
        labels = cut(labels.join(label, "label", "left").select("key", F.coalesce("into_label", "label").alias("label")), "near-labels")
        apart = edges.join(one, "a").join(other, "b").where("into_a != into_b").select(*_ordered("into_a", "into_b"))
        edges = cut(apart.distinct(), "near-edges")
        if edges.isEmpty():
            return labels


def _apart(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct pairs of a text and the centre of another group that share a bucket.

    A text meets the same centres in many buckets, so its centres are gathered (at most ``BANDS`` times
    ``CENTRES``) and made distinct before they become pairs.
    """
    grouped = cut(shared.join(labels, "key", "left").select("band", "key", "by", F.coalesce("label", "key").alias("label")), "near-grouped")
    centres = grouped.groupBy("band", "label").agg(F.max("by").alias("by"))
    rank = Window.partitionBy("band").orderBy(F.col("by").desc())
    centres = centres.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= CENTRES)
    centres = centres.groupBy("band").agg(F.collect_list(F.struct("label", F.col("by.b").alias("b"))).alias("centres")).where(F.size("centres") > 1)
    met = grouped.join(centres, "band").groupBy("key", "label").agg(F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres"))
    others = F.filter("centres", lambda centre: centre.label != F.col("label"))
    return met.select("key", F.explode(others).alias("other")).select(*_ordered("key", "other.b")).distinct()


def _left_apart(shared: DataFrame, labels: DataFrame, packed: DataFrame) -> DataFrame:
    """Packed shingles of the texts that share a bucket with another group; ``team`` stands for their own group."""
    grouped = shared.select("band", "key").join(labels, "key", "left").select("band", "key", F.xxhash64(F.coalesce("label", "key")).alias("team"))
    grouped = cut(grouped, "near-grouped")
    mixed = cut(grouped.groupBy("band").agg(F.min("team").alias("least"), F.max("team").alias("most")).where("least != most").select("band"), "near-mixed")
    return cut(packed.join(grouped.join(mixed, "band").select("key", "team").distinct(), "key"), "near-apart")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Give each row of ``docs`` the group of near-duplicates it belongs to.

    Returns ``doc_id``, ``key`` (stands for the text), ``class_id`` (the least ``doc_id`` of the
    group) and ``n_texts``, the number of different texts in it. Groups are what links of similarity
    ``threshold`` or more connect. Equal texts are always in one group and are compared once;
    null and empty texts form a group of their own. A text of fewer than five words is near only
    to texts with the same words. Where all ids of a group are null, so is ``class_id``.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), _key(F.col("text")).alias("key"))
    bands = _bands(keyed)
    buckets = cut(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "near-buckets")
    shared = bands.join(buckets, "band")
    # The text that meets most others is the likeliest centre of a group, such as the original of many edited copies.
    meets = shared.groupBy("key").agg(F.struct(F.sum("n").alias("n"), F.col("key").alias("b")).alias("by"))
    shared = cut(shared.select("band", "key").join(meets, "key"), "near-shared")
    leaders = shared.groupBy("band").agg(F.max("by").alias("leader")).select("band", F.col("leader.b").alias("b"))
    tried = cut(shared.join(leaders, "band").where("key != b").select(*_ordered("key", "b")).distinct(), "near-pairs")
    packed = _packed(keyed, tried.select(F.explode(F.array("a", "b")).alias("key")))
    links = _verified(packed, tried, threshold)
    labels = components(links)

    # Buckets that still hold several groups: compare each text with the centres of the other groups, until no groups join.
    while True:
        further = cut(_apart(shared, labels).join(tried, ["a", "b"], "left_anti"), "near-pairs")
        more = _verified(packed, further, threshold)
        if more.isEmpty():
            break
        tried, links = tried.union(further), links.union(more)
        labels = components(links)

    # What no centre shows: links between other members of groups that share a bucket.
    last = cut(candidates(_left_apart(shared, labels, packed), threshold).join(tried, ["a", "b"], "left_anti"), "near-pairs")
    more = _verified(packed, last, threshold)
    if not more.isEmpty():
        labels = components(links.union(more))

    rows = keyed.select("doc_id", "key").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    rows = cut(rows, "near-rows")
    texts = rows.groupBy("label", "key").agg(F.min("doc_id").alias("doc_id"))
    classes = texts.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_texts"))
    return rows.join(classes, "label").select("doc_id", "key", "class_id", "n_texts")


def keep_first(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with the least ``doc_id`` of each group of near-duplicates; equal rows count once."""
    def name(doc_id: Column, key: Column) -> Column:  # one key for both, so that dropping equal rows needs no further shuffle
        return F.unhex(F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"), F.lit(":").cast("binary"), key)))

    found = near_duplicates(docs, threshold).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    found = found.select(name(F.col("doc_id"), F.col("key")).alias("name")).distinct()
    kept = docs.select(F.struct("*").alias("row"), name(F.col("doc_id").cast("bigint"), _key(F.col("text"))).alias("name"))
    return kept.join(found, "name").dropDuplicates(["name"]).select("row.*")
