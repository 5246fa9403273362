"""Token ids of a corpus as binary files that a training job can map into memory.

A file holds the ids of its documents one after another, and where each
document ends. The ends only grow, so they are kept in Elias-Fano form: the low
bits of each value as they are, the high bits as gaps in unary. That takes
about two bits a document more than its share of the low bits, instead of 64,
and any single end can still be read by itself. Document ids are ascending and
kept in the same way.

Layout, little-endian: the magic ``TRWLIDS1``; six unsigned 64-bit integers (documents,
of them without id, ids, bytes of an id, and the sizes in bytes of the two Elias-Fano
lists); the list of document ids, the list of ends, and the ids.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.llm.ordering import n_partitions, range_number
from trawl.llm.textbytes import blocks
from trawl.llm.tokenization import codec
from trawl.session import job_dir

MAGIC = b"TRWLIDS1"
IDS_PER_FILE = 4_000_000
#: The position of every 256th set bit is kept, so that a search reads few words.
SAMPLE = 256


class EliasFano:
    """A list of integers that never fall, in near-minimal space."""

    _head = struct.Struct("<qQQQ")

    def __init__(self, first: int, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.first, self.n, self.low_bits, self.low, self.high = first, n, low_bits, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        self._words = np.searchsorted(ones, np.arange(0, n, SAMPLE), side="right")  # the word that holds each sampled bit
        self._ones = ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        first = int(values[0]) if n else 0
        rest = (values.astype(np.int64) - first).view(np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        at = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(at[-1]) // 64 + 1 if n else 0) * 64, np.uint8)
        high[at] = 1
        return cls(first, n, low_bits, low, np.packbits(high, bitorder="little").view(np.uint64))

    def __getitem__(self, i: int) -> int:
        """One value: the position of the i-th set bit gives its high bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        word = int(self._words[i // SAMPLE])
        while self._ones[word] <= i:
            word += 1
        left = i - (int(self._ones[word - 1]) if word else 0)
        bits = int(self.high[word])
        for _ in range(left):
            bits &= bits - 1
        high = word * 64 + (bits & -bits).bit_length() - 1 - i
        start = i * self.low_bits
        piece = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return self.first + (high << self.low_bits) + (piece >> start % 8 & (1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return self.first + (high << self.low_bits) + low

    def to_bytes(self) -> bytes:
        return self._head.pack(self.first, self.n, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        first, n, low_bits, size = cls._head.unpack_from(data)
        at = cls._head.size
        return cls(first, n, low_bits, np.frombuffer(data, np.uint8, size, at), np.frombuffer(data, np.uint64, -1, at + size))


def pack(doc_ids: list[int | None], ids: list[bytes], id_bytes: int) -> bytes:
    """The content of one file. Documents without id come first; the others ascend."""
    unnamed = sum(i is None for i in doc_ids)
    names = EliasFano.of(np.array(doc_ids[unnamed:], np.int64)).to_bytes()
    ends = EliasFano.of(np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)).to_bytes()
    stream = np.frombuffer(b"".join(ids), "<u4")
    out = io.BytesIO()
    out.write(MAGIC + struct.pack("<6Q", len(ids), unnamed, len(stream), id_bytes, len(names), len(ends)))
    out.write(names + ends + stream.astype(f"<u{id_bytes}").tobytes())
    return out.getvalue()


def unpack(data: bytes) -> tuple[list[int | None], EliasFano, np.ndarray]:
    """Document ids, ends of the documents, and the array of ids of one file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    n, unnamed, n_ids, id_bytes, names, ends = struct.unpack_from("<6Q", data, 8)
    at = 8 + 6 * 8
    doc_ids = [None] * unnamed + EliasFano.from_bytes(data[at : at + names]).values().tolist()
    return doc_ids, EliasFano.from_bytes(data[at + names : at + names + ends]), np.frombuffer(data, f"<u{id_bytes}", n_ids, at + names + ends)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None, ids_per_file: int = IDS_PER_FILE) -> str:
    """Encode ``text`` and write the ids in ascending order of ``doc_id``; returns the folder.

    ``end_id`` follows each document, so an empty or null text has one id. Rows without
    ``doc_id`` come first; rows with equal ids stand by text. An empty table gives a folder
    without token files. Each task writes files of its own range of ids under new names, and
    the list of files (``files``, Parquet) names those of finished tasks only, so a task may
    run twice. A file has ``ids_per_file`` ids, or one document with more.
    """
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "token-files")
    n = n_partitions(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    ranged = docs.withColumn("range", range_number(docs, F.col("doc_id"), n))
    ordered = ranged.repartitionById(n, "range").sortWithinPartitions("range", "doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        bpe, task = codec(vocabulary), TaskContext.get()
        store, top = FileSystem.from_uri(folder)
        id_bytes = 2 if max(len(bpe.bytes_of) - 1, end_id) < 1 << 16 else 4
        end = struct.pack("<I", end_id)
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        written = 0

        def flush() -> pa.RecordBatch:
            nonlocal written
            name = f"ids-{task.partitionId():06d}-{written:06d}-{task.taskAttemptId()}.bin"
            store.create_dir(top, recursive=True)
            with store.open_output_stream(f"{top}/{name}") as out:
                out.write(pack(doc_ids, ids, id_bytes))
            row = {"range": task.partitionId(), "number": written, "name": name, "n_ids": sum(map(len, ids)) // 4}
            written += 1
            doc_ids.clear()
            ids.clear()
            return pa.RecordBatch.from_pylist([row])

        held = 0
        for batch in blocks(batches, "text"):
            encoded = bpe.encode(batch.column("text")).to_pylist()
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                if ids and held + len(found) // 4 + 1 > ids_per_file:
                    yield flush()
                    held = 0
                doc_ids.append(doc_id)
                ids.append(found + end)
                held += len(found) // 4 + 1
        if ids:
            yield flush()

    ordered.select("doc_id", "text").mapInArrow(write, "range bigint, number bigint, name string, n_ids bigint").write.parquet(f"{folder}/files")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (binary, little-endian unsigned 32-bit integers).
    """
    earlier = Window.partitionBy(F.lit(0)).orderBy("range", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    files = files.select("name", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, top = FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{top}/{file['name']}") as source:
                    doc_ids, ends, stream = unpack(source.read())
                ends = ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                for lo in range(0, len(ends), 1000):
                    part = slice(lo, lo + 1000)
                    ids = [stream[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part], strict=True)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[part], pa.int64()), pa.array(starts[part] + file["base"]),
                        pa.array(ends[part] - starts[part]), pa.array(ids, pa.binary())], schema.names)

    return files.repartition(n_partitions(spark)).mapInArrow(read, schema)
