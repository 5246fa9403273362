"""Byte-level BPE over Arrow batches: texts to token ids and back.

Byte-level BPE never merges across the start of a new word, so a text can be
cut before each single space that a word follows, and each distinct piece is
encoded once per worker, together with others that are new. The tokenizers library does the encoding; it writes
each byte as one printable character, and the table of those characters turns
ids back into bytes. A token may end within a character, so decoding joins the
bytes of all tokens before it reads them as text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trawl.llm.textbytes import blocks, buffers

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes that, after a space, surely begin a word: printable ASCII, and first bytes of characters of which none is white space.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def read_vocabulary(path: str | os.PathLike) -> str:
    """A tokenizer definition (JSON) from a ``.json`` file or a ``.tiktoken`` file of ranks.

    The text is shipped with the tasks, so only the driver needs the file. Ranks name whole
    tokens; each way to join two tokens into a third becomes a merge of the third's rank,
    which is how the ranks are applied.
    """
    data = Path(path).read_bytes()
    if not str(path).endswith(".tiktoken"):
        return data.decode()
    from tokenizers.pre_tokenizers import ByteLevel

    letters = byte_letters()
    assert sorted(letters) == sorted(ByteLevel.alphabet())
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    spell = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        halves.sort(key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
        merges += [[spell[a], spell[b]] for a, b in halves]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
        "decoder": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {spell[token]: rank for token, rank in ranks.items()}, "merges": merges}})


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from code point 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """Encodes texts to packed ids (little-endian unsigned 32-bit integers) and decodes them."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are ordinary text
        of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
        spelled = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.bytes_of = [b""] * (max(spelled, default=-1) + 1)
        for i, token in spelled.items():
            self.bytes_of[i] = bytes(of_letter[c] for c in token) if of_letter.keys() >= set(token) else token.encode()
        self.lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Packed ids of each text; null counts as empty."""
        data, at = buffers(texts)
        start = np.zeros(len(data) + 1, bool)
        start[at] = True
        start[:-2] |= (data[:-1] == 0x20) & _STARTS_WORD[data[1:]]
        start = np.flatnonzero(start)  # the last one is the end of the data
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([piece for piece in distinct if piece not in self.known])
        found = list(map(self.known.__getitem__, distinct))
        ids = pa.LargeListArray.from_arrays(
            np.cumsum([0, *map(len, found)]) // 4, np.frombuffer(b"".join(found), "<u4")).take(pieces.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(start, at)] * 4
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), ids.values.buffers()[1]])

    def _learn(self, new: list[bytes]) -> None:
        """Encode pieces that are not known yet, many as one text. Only pieces that start a word can follow others."""
        groups, others = [], []
        for piece in new:
            (groups if len(piece) > 1 and piece[0] == 0x20 and _STARTS_WORD[piece[1]] else others).append(piece)
        groups = [groups[i : i + 1000] for i in range(0, len(groups), 1000)] + [[piece] for piece in others]
        for group in groups:
            text = b"".join(group).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(piece) for piece in group])) + 1
            packed, start = ids.tobytes(), 0
            for piece, end in zip(group, (ends * 4).tolist(), strict=True):
                self.known[piece] = packed[start:end]
                start = end

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of each token; a character split between tokens belongs to all of them."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        starts = np.concatenate([ends[:0], [0], ends[:-1]])[: len(ends)]
        return character[starts].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """One codec per worker and vocabulary."""
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, keep: list[str], offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Encode ``text`` without special tokens.

    Returns the columns ``keep``, then ``n_tokens`` and ``ids`` (binary, little-endian unsigned
    32-bit integers); with ``offsets``, ``starts`` and ``ends`` (first character and end of each
    token); with ``decoded``, the bytes that the ids decode to. A null text counts as empty and
    has no ids. A whole text is encoded at a time, whatever its length.
    """
    fields = [docs.schema[c] for c in keep] + [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    if offsets:
        fields += [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("starts", "ends")]
    if decoded:
        fields.append(T.StructField("decoded", T.BinaryType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in blocks(batches, "text"):
            packed = bpe.encode(batch.column("text"))
            ids = packed.to_pylist() if offsets or decoded else []
            columns = [batch.column(c) for c in keep]
            columns += [pa.array([len(i.as_buffer()) // 4 for i in packed], pa.int64()), packed]
            if offsets:
                spans = [bpe.offsets(t or "", i) for t, i in zip(batch.column("text").to_pylist(), ids, strict=True)]
                columns += [pa.array([s[k] for s in spans], pa.list_(pa.int32())) for k in (0, 1)]
            if decoded:
                columns.append(pa.array([bpe.decode(i) for i in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(encode, T.StructType(fields))


def decode_ids(tokens: DataFrame, vocabulary: str, column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of packed ids. Bytes that are no whole character become U+FFFD; null ids give null."""
    from pyspark.sql import functions as F

    decode = _decoder(vocabulary)
    return tokens.withColumn("decoded", F.arrow_udf(decode, T.StringType())(column))


def _decoder(vocabulary: str) -> Callable[[pa.Array], pa.Array]:
    def decode(ids: pa.Array) -> pa.Array:
        bpe = codec(vocabulary)
        return pa.array([None if i is None else bpe.decode(i).decode(errors="replace") for i in ids.to_pylist()], pa.string())

    return decode
