"""Align the tokens of two tokenizers, and find which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Where tokens of both end, a group of tokens
ends; an A token and a B token are linked where their bytes overlap. How often a pair of ids
is linked in the whole corpus says how well one stands for the other.

Pairs are counted with an inverted index. Documents are dealt into blocks, and in
each block a pair has bitmaps of the documents that link it: plane ``k`` holds
those whose number of links has bit ``k`` set. The planes' populations, times two to the
power of ``k``, add up to the links of a pair; the population of their union is its number of
documents. Counts are summed over blocks, and each block's bitmaps hand them back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.llm.textbytes import blocks, buffers
from trawl.llm.tokenization import REMEMBERED, Codec, codec
from trawl.session import cut

#: A block of the index ends at so many documents or links. One longer text is a block of its own.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 16, 1 << 22
#: Ids of both tokenizers have at most so many bits, so that a pair and a document fit into 64.
ID_BITS = 24

_SPACE = 0x20


class PieceCodec:
    """Encodes texts that begin with a space by a sentencepiece model that writes a space as U+2581.

    No piece has a space after another character, so a text can be cut before each run of spaces,
    and each distinct part is encoded once per worker.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.in_parts = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[bytes, bytes | None] = {}

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each text's ids start and end, and which texts the ids don't spell exactly (these have none)."""
        start = np.zeros(len(data) + 1, bool)
        start[at] = True
        if self.in_parts:
            start[1:-1] |= (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        start = np.flatnonzero(start)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)]).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [part for part in distinct if part not in self.known]
        for part in new:
            if part.endswith(b" "):  # at the end of a text; before another part, its spaces would join those
                self._learn([part])
        new = [part for part in new if not part.endswith(b" ")]
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        found = list(map(self.known.__getitem__, distinct))
        code = parts.indices
        bounds = np.searchsorted(start, at)  # numbers of the parts that texts start with
        odd = np.zeros(len(at) - 1, bool)
        if None in found:
            lost = np.append(0, np.cumsum(np.array([ids is None for ids in found])[code.to_numpy()]))
            odd = lost[bounds[1:]] > lost[bounds[:-1]]
            found = [ids or b"" for ids in found]
        ids = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, found)]) // 4, np.frombuffer(b"".join(found), "<u4")).take(code)
        ends = ids.offsets.to_numpy()[bounds]
        ids = ids.flatten().to_numpy()
        if odd.any():
            ids = ids[np.repeat(~odd, np.diff(ends))]
            ends = np.append(0, np.cumsum(np.where(odd, 0, np.diff(ends))))
        return ids, ends, odd

    def _learn(self, parts: list[bytes]) -> None:
        """Encode parts that are not known yet as one text; alone, if that isn't spelled exactly."""
        whole = b"".join(parts)
        ids = self.model.encode(whole[1:].decode()) if whole != b" " else [self.model.piece_to_id("▁")]
        ids = np.array(ids, np.int64)
        if whole[:1] != b" " or b"".join(map(self.bytes_of.__getitem__, ids.tolist())) != whole:
            if len(parts) > 1:
                for part in parts:
                    self._learn([part])
            else:
                self.known[parts[0]] = None
            return
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(part) for part in parts])) + 1
        packed, start = ids.astype("<u4").tobytes(), 0
        for part, end in zip(parts, (ends * 4).tolist(), strict=True):
            self.known[part] = packed[start:end]
            start = end


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """One codec per worker and model."""
    return PieceCodec(model)


@dataclass
class Aligned:
    """The aligned tokens of several texts. Text ``i`` has the A tokens ``at_a[i]`` to ``at_a[i + 1]``; ``b`` alike."""

    a: np.ndarray
    at_a: np.ndarray
    b: np.ndarray
    at_b: np.ndarray
    closes_a: np.ndarray  # whether a token is the last of its group
    closes_b: np.ndarray
    link_a: np.ndarray  # token numbers of each link
    link_b: np.ndarray


def align(bpe: Codec, pieces: PieceCodec, texts: pa.Array) -> Aligned:
    """Align the tokens of texts that begin with a space. Null texts, and those that either tokenizer changes, have none."""
    data, at = buffers(texts)
    if not len(data):
        none, zeros = np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        return Aligned(none, zeros, none, zeros, none > 0, none > 0, none, none)
    b, at_b, odd = pieces.encode(data, at)
    if odd.any():
        texts = pa.array([None if gone else text for text, gone in zip(texts.to_pylist(), odd, strict=True)], pa.string())
    values, at_a = buffers(bpe.encode(texts))
    a, at_a = values.view("<u4"), at_a // 4
    ends_a, ends_b = np.cumsum(bpe.lengths[a]), np.cumsum(pieces.lengths[b])
    first = np.searchsorted(ends_b, np.append(0, ends_a[:-1])[: len(a)], side="right")
    last = np.searchsorted(ends_b, ends_a, side="left")
    counts = last - first + 1
    link_a = np.repeat(np.arange(len(a)), counts)
    link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(counts) + counts, counts)
    closes_a = ends_b[last] == ends_a
    closes_b = np.zeros(len(b), bool)
    closes_b[last[closes_a]] = True
    return Aligned(a, at_a, b, at_b, closes_a, closes_b, link_a, link_b)


@lru_cache(maxsize=2)
def _spelled(n_a: int, n_b: int) -> pa.Array:
    """Each id with what may follow it in a spelled group: A ids with ``,`` or ``|``, then B ids with ``,`` or ``;``."""
    return pa.array([f"{i}{mark}".encode() for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks], pa.large_binary())


def spell_groups(found: Aligned, n_a: int, n_b: int) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    until_a, until_b = np.flatnonzero(found.closes_a) + 1, np.flatnonzero(found.closes_b) + 1
    group_a, group_b = (np.cumsum(closes) - closes for closes in (found.closes_a, found.closes_b))
    order = np.zeros(len(found.a) + len(found.b), np.int64)
    order[np.arange(len(found.a)) + np.append(0, until_b)[group_a]] = found.a * np.int64(2) + found.closes_a
    order[np.arange(len(found.b)) + until_a[group_b]] = 2 * n_a + found.b * np.int64(2) + found.closes_b
    spelled = _spelled(n_a, n_b).take(pa.array(order))
    data, at = buffers(spelled)
    at = at[found.at_a + found.at_b].astype(np.int32)
    whole = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return pc.ascii_rtrim(whole, ";")


_POSTINGS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64()), ("documents", pa.int32()), ("planes", pa.list_(pa.binary()))])


def _bitmap(places: np.ndarray, n: int) -> bytes:
    """A set of documents in the shorter form: 16-bit numbers, or a byte and one bit for each document of the block."""
    if 16 * len(places) <= n + 8:
        return places.astype("<u2").tobytes()
    bits = np.zeros(-(-n // 16) * 16, bool)
    bits[places] = True
    return b"\1" + np.packbits(bits).tobytes()


def documents_of(bitmap: bytes) -> np.ndarray:
    """The documents in a bitmap. Only the form with bits has an odd length."""
    if len(bitmap) % 2:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)[1:]))
    return np.frombuffer(bitmap, "<u2")


def postings(keys: np.ndarray, n: int) -> pa.RecordBatch:
    """The index of a block of ``n`` documents, one row for each pair.

    A key is an A id, a B id and a document (16 bits), one for each link.
    """
    keys = np.sort(keys)
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    times = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    pair, place = keys >> np.uint64(16), (keys & np.uint64(0xFFFF)).astype(np.int64)
    start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    links, in_union = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    of_pair = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(pair))))
    row, plane, bitmaps = [], [], []
    for k in range(int(times.max(initial=0)).bit_length()):
        set_here = np.flatnonzero((times >> k) & 1)
        population = np.bincount(of_pair[set_here], minlength=len(start))
        links += population << k
        in_union += np.bincount(of_pair[set_here[(times[set_here] & ((1 << k) - 1)) == 0]], minlength=len(start))
        held = np.flatnonzero(population)
        ends = np.cumsum(population[held]).tolist()
        places = place[set_here]
        row.append(held)
        plane.append(np.full(len(held), k))
        lo = 0
        for hi in ends:
            bitmaps.append(_bitmap(places[lo:hi], n))
            lo = hi
    row, plane = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (row, plane))
    planes = np.zeros(len(start), np.int64)
    np.maximum.at(planes, row, plane + 1)
    slot = np.full(int(planes.sum()), len(bitmaps))  # planes without documents stay empty
    first = np.append(0, np.cumsum(planes))
    slot[first[row] + plane] = np.arange(len(bitmaps))
    held = pa.array([*bitmaps, b""], pa.binary()).take(pa.array(slot))
    return pa.RecordBatch.from_arrays([
        pa.array((pair[start] >> np.uint64(ID_BITS)).astype(np.int32)),
        pa.array((pair[start] & np.uint64((1 << ID_BITS) - 1)).astype(np.int32)),
        pa.array(links), pa.array(in_union.astype(np.int32)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), held)], schema=_POSTINGS)


@dataclass
class Alignment:
    """What ``align_texts`` finds.

    ``texts``: ``row`` (the kept columns), ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``.
    ``pairs``: for each linked pair of ids ``a``, ``b``, its ``links`` and ``documents`` in the corpus, and ``best``, whether
    no other ``a`` has more links to this ``b``. ``scores``: for texts with tokens, ``n_best``, how many links are those of a best
    pair, and ``count_sum``, the corpus-wide ``links`` of their pairs, added up. ``block`` and ``place`` name a text in both tables.
    """

    texts: DataFrame
    pairs: DataFrame
    scores: DataFrame


def align_texts(docs: DataFrame, vocabulary: str, model: bytes, keep: list[str], groups: Column | None = None) -> Alignment:
    """Align the tokens of each ``text``, after a space, by a byte-level BPE (A) and a sentencepiece model (B).

    ``vocabulary`` is the definition that ``read_vocabulary`` gives, ``model`` the content of the model file.
    Names of special tokens in a text are ordinary text. ``groups`` spells the groups as ``a1,a2|b1;a3|b2,b3``;
    an expression over it, such as a digest, may be kept instead. A null or empty text has no tokens. Neither has one that the
    ids of either tokenizer don't spell exactly, such as one with a U+2581. Equal rows are counted each. An empty table gives empty tables.
    """
    n_a, n_b = len(codec(vocabulary).bytes_of), len(piece_codec(model).bytes_of)
    assert max(n_a, n_b) <= 1 << ID_BITS
    rows = docs.select(F.struct(*keep).alias("row"), F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"))
    fields = [("block", T.LongType()), ("place", T.IntegerType()), ("row", rows.schema["row"].dataType)]
    fields += [(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [("groups", T.StringType())]
    fields += [("a", T.IntegerType()), ("b", T.IntegerType()), ("links", T.LongType()), ("documents", T.IntegerType()), ("planes", T.ArrayType(T.BinaryType()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, pieces = codec(vocabulary), piece_codec(model)
        block, n, keys = TaskContext.get().partitionId() << 32, 0, []
        row_type = None

        def index() -> pa.RecordBatch:
            found = postings(np.concatenate(keys), n)
            held = {"block": pa.array(np.full(found.num_rows, block)), **dict(zip(found.schema.names, found.columns, strict=True))}
            return _batch(fields, held, found.num_rows, row_type)

        for batch in blocks(batches, "text"):
            row_type = batch.column("row").type
            if n + batch.num_rows > BLOCK_DOCUMENTS or sum(map(len, keys)) > BLOCK_LINKS:
                yield index()
                block, n, keys = block + 1, 0, []
            found = align(bpe, pieces, batch.column("text"))
            place = np.arange(n, n + batch.num_rows)
            text_a = np.repeat(place, np.diff(found.at_a))
            key = (found.a.astype(np.uint64)[found.link_a] << np.uint64(ID_BITS)) | found.b.astype(np.uint64)[found.link_b]
            keys.append((key << np.uint64(16)) | text_a[found.link_a].astype(np.uint64))
            n_groups, n_links = (np.bincount(x - n, minlength=batch.num_rows) for x in (text_a[found.closes_a], text_a[found.link_a]))
            yield _batch(fields, {
                "block": pa.array(np.full(batch.num_rows, block)), "place": pa.array(place.astype(np.int32)), "row": batch.column("row"),
                "n_a": pa.array(np.diff(found.at_a)), "n_b": pa.array(np.diff(found.at_b)), "n_groups": pa.array(n_groups),
                "n_links": pa.array(n_links), "groups": spell_groups(found, n_a, n_b)}, batch.num_rows, row_type)
            n += batch.num_rows
        if n:
            yield index()

    schema = T.StructType([T.StructField(name, kind) for name, kind in fields])
    found = rows.mapInArrow(run, schema)
    found = cut(found if groups is None else found.withColumn("groups", groups), "alignment")
    postings_of = found.where("a IS NOT NULL").select("block", "a", "b", "links", "documents", "planes")
    pairs = postings_of.groupBy("a", "b").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents"))
    pairs = cut(pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b"))), "alignment-pairs")
    scored = postings_of.select("block", "a", "b", "planes").join(pairs, ["a", "b"]).select("block", "planes", "links", "best")
    scores = scored.groupBy("block").applyInArrow(_hand_back, "block bigint, place int, n_best bigint, count_sum bigint")
    return Alignment(found.where("place IS NOT NULL").select("block", "place", "row", "n_a", "n_b", "n_groups", "n_links", "groups"), pairs, scores)


def _batch(fields: list[tuple[str, T.DataType]], held: dict[str, pa.Array], n: int, row_type: pa.DataType) -> pa.RecordBatch:
    """A batch with all fields; those not held are null."""
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.RecordBatch.from_arrays([
        held[name] if name in held else pa.nulls(n, row_type if name == "row" else to_arrow_type(kind)) for name, kind in fields], [name for name, _ in fields])


def _hand_back(scored: pa.Table) -> pa.Table:
    """The scores of the documents of one block, from its bitmaps."""
    best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for batch in scored.to_batches():
        for planes, links, is_best in zip(*(batch.column(c).to_pylist() for c in ("planes", "links", "best")), strict=True):
            for k, bitmap in enumerate(planes):
                documents = documents_of(bitmap)
                total[documents] += links << k
                if is_best:
                    best[documents] += 1 << k
    place = np.flatnonzero(total)
    block = np.full(len(place), scored.column("block")[0].as_py())
    return pa.table({"block": block, "place": place.astype(np.int32), "n_best": best[place], "count_sum": total[place]})
