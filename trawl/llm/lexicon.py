"""Byte-level BPE with a lexicon of frequent words, compiled into a minimal acyclic transducer.

The lexicon is an automaton in which words share their beginnings and, as equal
states are merged, their endings. Each arc puts out how many words come before the ones it leads to; along a
word these add up to the word's number, which names its token ids. The automaton is one file of integers. Spark copies
it to every executor once, and all workers there map the same file into memory. Words that it does not
hold are merged by the ranks of the vocabulary, one merge at a time, so the lexicon changes the speed alone.

A text is cut before each single space that a word follows, where no token continues. What lies between two cuts is
a *word* here, with its space and punctuation.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.llm.textbytes import blocks, buffers
from trawl.llm.tokenization import byte_letters

#: Words in the lexicon. It then takes about a megabyte.
LEXICON_WORDS = 1 << 15
#: Other words that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Words of so many bytes or more are merged one by one, with a heap.
LONG_WORD = 200

#: Bytes that begin a word after a space: printable ASCII, and first bytes of characters of which none is white space.
_BEGINS = np.zeros(256, bool)
_BEGINS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_NO_MERGE = 1 << 60


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """The transducer of sorted distinct words and their token ids, as one array of 32-bit integers.

    It holds five lengths, then: arcs (state times 256 plus byte, ascending), where they lead, what they put out,
    whether each state ends a word, where each word's ids begin, and the ids.
    """
    registered: dict[tuple, int] = {}
    states: list[tuple] = []  # (ends a word, ((byte, state), ...)), later states lead to earlier ones
    path: list[list] = [[False, []]]  # states of the last word, which may still get arcs
    taken: list[int] = []  # bytes of the last word

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = (ends, tuple(arcs))
            if state not in registered:
                registered[state] = len(states)
                states.append(state)
            path[-1][1].append((taken.pop(), registered[state]))

    for word in words:
        shared = len(os.path.commonprefix([word, bytes(taken)]))
        settle(shared)
        for byte in word[shared:]:
            taken.append(byte)
            path.append([False, []])
        path[-1][0] = True
    settle(0)
    states.append((path[0][0], tuple(path[0][1])))

    below = np.zeros(len(states), np.int64)  # words that can be read from a state on
    arcs = []
    for number, (ends, leaving) in enumerate(states):
        count = int(ends)
        for byte, state in leaving:
            arcs.append(((len(states) - 1 - number) * 256 + byte, len(states) - 1 - state, count))
            count += int(below[state])
        below[number] = count
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3).T
    ends = np.array([ends for ends, _ in reversed(states)], np.int64)
    at = np.cumsum([0, *map(len, ids)])
    parts = [*table, ends, at, np.array([i for found in ids for i in found], np.int64)]
    return np.concatenate([[len(p) for p in parts[2:]], [0], *parts]).astype("<u4")


class Lexicon:
    """A compiled lexicon, looked up for many words at once."""

    def __init__(self, compiled: np.ndarray):
        n_arcs, n_states, n_at, n_ids = compiled[:4].tolist()
        bounds = np.cumsum([5, n_arcs, n_arcs, n_arcs, n_states, n_at, n_ids])
        self.arcs, self.leads, self.output, self.ends, at, ids = (compiled[a:b] for a, b in zip(bounds, bounds[1:], strict=False))
        self.ids = pa.LargeListArray.from_arrays(at.astype(np.int64), ids)

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for those that the lexicon does not hold."""
        found = np.full(len(starts), -1)
        word, state, number = np.arange(len(starts)), np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.int64)
        at = starts.copy()
        while len(word) and len(self.arcs):
            done = at == ends[word]
            last = done & (self.ends[state] == 1)
            found[word[last]] = number[last]
            word, state, number, at = (x[~done] for x in (word, state, number, at))
            arc = state * np.uint32(256) + data[at]
            place = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            on = self.arcs[place] == arc
            place = place[on]
            word, at = word[on], at[on] + 1
            state, number = self.leads[place], number[on] + self.output[place]
        return found


@lru_cache(maxsize=2)
def _mapped(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), "<u4", "r"))


class Merger:
    """Encodes words by merging their bytes, the pair of lowest rank first and the leftmost of equals."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        model = json.loads(vocabulary)
        ids = model["model"]["vocab"]
        letters = byte_letters()
        self.letter = np.array([ids[c] for c in letters], np.int64)
        self.rank, self.made = {}, []
        for rank, (a, b) in enumerate(model["model"]["merges"]):
            self.rank.setdefault(ids[a] << 32 | ids[b], rank)
            self.made.append(ids[a + b])
        self.made = np.array(self.made, np.int64)
        self.pairs = np.array(sorted(self.rank), np.int64)
        self.rank_of = np.array([self.rank[pair] for pair in self.pairs.tolist()], np.int64)
        self.added = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        assert not any(t[c] for t in model["added_tokens"] for c in ("single_word", "lstrip", "rstrip"))
        self.names = re.compile(b"|".join(sorted(map(re.escape, self.added), key=len, reverse=True)) or b"(?!)")
        of_letter = {letter: byte for byte, letter in enumerate(letters)}
        spelled = {i: bytes(map(of_letter.__getitem__, token)) for token, i in ids.items()} | {i: token for token, i in self.added.items()}
        self.bytes_of = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self.lengths = pc.binary_length(self.bytes_of).to_numpy()
        self.known: dict[bytes, bytes] = {}

    def cuts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where words begin, and the end of the data. The name of a special token is a word of its own."""
        start = np.zeros(len(data) + 1, bool)
        start[:-2] |= (data[:-1] == 0x20) & _BEGINS[data[1:]]
        start[at] = True
        raw = data.tobytes()
        if any(name in raw for name in self.added):
            for lo, hi in zip(at.tolist(), at[1:].tolist(), strict=False):
                for name in self.names.finditer(raw, lo, hi):
                    start[name.start() + 1 : name.end()] = False
                    start[[name.start(), name.end()]] = True
        return np.flatnonzero(start)

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pair = first << 32 | second
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.rank_of[place], _NO_MERGE)

    def merge(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Token ids of the words between the offsets ``at``, in order. Every round merges one pair in each word that still has one."""
        ids, word = self.letter[data], np.repeat(np.arange(len(at) - 1), np.diff(at))
        merged = []
        for i in np.flatnonzero(np.diff(at) >= LONG_WORD):
            found = self._merge_long(ids[at[i] : at[i + 1]].tolist())
            merged.append((np.full(len(found), i), np.array(found, np.int64)))
        short = np.repeat(np.diff(at) < LONG_WORD, np.diff(at))
        ids, word = ids[short], word[short]
        ranks = np.full(len(ids), _NO_MERGE)
        ranks[:-1] = np.where(word[1:] == word[:-1], self._ranks(ids[:-1], ids[1:]), _NO_MERGE)
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, start), np.diff(np.append(start, len(ids))))
            going = least < _NO_MERGE
            merged.append((word[~going], ids[~going]))
            ids, word, ranks, least = (x[going] for x in (ids, word, ranks, least))
            at_least = np.flatnonzero(ranks == least)
            at_least = at_least[np.append(True, word[at_least[1:]] != word[at_least[:-1]])[: len(at_least)]]  # the leftmost in each word
            ids[at_least] = self.made[least[at_least]]
            left = np.ones(len(ids), bool)
            left[at_least + 1] = False
            ids, word, ranks = (x[left] for x in (ids, word, ranks))
            new = at_least - np.arange(len(at_least))
            ranks[new] = _NO_MERGE
            for pair in (new, new - 1):
                pair = pair[(pair >= 0) & (pair < len(ids) - 1)]
                pair = pair[word[pair] == word[pair + 1]]
                ranks[pair] = self._ranks(ids[pair], ids[pair + 1])
        word, ids = (np.concatenate([np.zeros(0, np.int64), *(m[k] for m in merged)]) for k in (0, 1))
        return ids[np.argsort(word, kind="stable")]

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one word with a heap of pairs, whose time grows little faster than the word."""
        after, before = [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]
        heap = [(self.rank[pair], i, pair) for i, pair in enumerate(a << 32 | b for a, b in zip(word, word[1:], strict=False)) if pair in self.rank]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or word[i] < 0 or word[i] << 32 | word[j] != pair:
                continue  # one of the two was merged with another
            word[i], word[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                pair = word[left] << 32 | word[right]
                if left >= 0 and right >= 0 and pair in self.rank:
                    heapq.heappush(heap, (self.rank[pair], left, pair))
        return [i for i in word if i >= 0]

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are not known yet. The library splits off punctuation; those that begin with a space may follow others."""
        groups, others = [], []
        for word in words:
            if word in self.added:
                self.known[word] = np.array([self.added[word]], "<u4").tobytes()
            else:
                (groups if len(word) > 1 and word[0] == 0x20 and _BEGINS[word[1]] else others).append(word)
        groups = [groups[i : i + 1000] for i in range(0, len(groups), 1000)] + [[word] for word in others]
        sizes = [len(part) for group in groups for part, _ in self.splitter.pre_tokenize_str(b"".join(group).decode())]
        learned = [word for group in groups for word in group]
        ids = self.merge(np.frombuffer(b"".join(learned), np.uint8), np.cumsum([0, *sizes]))
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(word) for word in learned])) + 1
        packed, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(learned, (ends * 4).tolist(), strict=True):
            self.known[word] = packed[start:end]
            start = end

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.Array:
        """Token ids of each text; null counts as empty."""
        data, at = buffers(texts)
        start = self.cuts(data, at)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)]).dictionary_encode()
        distinct, bounds = buffers(words.dictionary)
        number = lexicon.numbers(distinct, bounds[:-1], bounds[1:])
        unseen = np.flatnonzero(number < 0)
        spelled = words.dictionary.take(pa.array(unseen)).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([word for word in spelled if word not in self.known])
        found = list(map(self.known.__getitem__, spelled))
        others = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, found)]) // 4, np.frombuffer(b"".join(found), "<u4"))
        number[unseen] = len(lexicon.ids) + np.arange(len(unseen))
        ids = pa.concat_arrays([lexicon.ids, others]).take(pa.array(number[words.indices.to_numpy()]))
        ends = ids.offsets.to_numpy()[np.searchsorted(start, at)]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids.flatten().cast(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; null gives null. Bytes that are no whole character become U+FFFD."""
        flat, counts = ids.flatten(), ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        data, at = buffers(self.bytes_of.take(flat))
        ends = at[np.append(0, np.cumsum(counts))].astype(np.int32)
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
        return pc.if_else(ids.is_null(), None, texts) if ids.null_count else texts


@lru_cache(maxsize=2)
def merger(vocabulary: str) -> Merger:
    """One per worker and vocabulary."""
    return Merger(vocabulary)


def frequent_words(docs: DataFrame, vocabulary: str, n: int = LEXICON_WORDS) -> list[bytes]:
    """The ``n`` most frequent words of all texts, sorted; among equals the smallest.

    Every text is read. Within a batch of texts, words that occur once are not counted: they are most of all words, and
    too rare for the lexicon. The choice of words never changes an id.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 22):
            data, at = buffers(batch.column("text"))
            start = merger(vocabulary).cuts(data, at)
            found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)]).value_counts()
            found = found.filter(pc.greater(found.field("counts"), 1))
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.binary()), found.field("counts")], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").where(F.octet_length("word") <= 64)
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n)
    return sorted(bytes(r["word"]) for r in top.select("word").collect())


def encode_with_lexicon(docs: DataFrame, vocabulary: str, keep: list[str], lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of each ``text`` as the tokenizers library gives them, and the text that they decode to.

    ``vocabulary`` is the content of a tokenizer file of byte-level BPE. The name of a special token in a text is that
    token, as the library has it. Returns ``row`` (the columns ``keep``), ``ids`` and ``decoded``.
    A null or empty text has no ids and decodes to an empty text. Whole texts are encoded, whatever their
    length; equal rows each give a row. An empty table gives an empty result.
    """
    bpe, spark = merger(vocabulary), docs.sparkSession
    words = frequent_words(docs, vocabulary, lexicon_words)
    bpe.learn(words)
    compiled = compile_lexicon(words, [np.frombuffer(bpe.known[word], "<u4").tolist() for word in words])
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="trawl-lexicon-"), name)  # read by this process alone, which hands it to the executors
    compiled.tofile(path)
    spark.sparkContext.addFile(path)

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            ids = merger(vocabulary).encode(batch.column("text"), _mapped(name))
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids, merger(vocabulary).decode(ids)], ["row", "ids", "decoded"])

    return rows.mapInArrow(encode, schema)
