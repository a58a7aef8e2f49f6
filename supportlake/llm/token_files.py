"""Token files: one wavelet matrix per shard of documents.

A wavelet matrix keeps token ids as bit planes. Each plane holds one bit of
every id, highest first, and each level sorts the ids stably by that bit.
Ranks over the planes give single tokens, counts within a range and the places
of an id without unpacking the rest.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from supportlake.llm.texts import in_chunks
from supportlake.llm.tokens import remembered_tokenizer
from supportlake.session import work_dir

#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 1_000_000
_MAGIC = b"WVM1"


class WaveletMatrix:
    """Token ids with random access, counting and occurrence lookup."""

    def __init__(self, planes: list[np.ndarray], length: int):
        self.length = length
        self._packed = planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max()) if len(ids) else 0
        levels = max(1, top.bit_length())
        values = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            ones = (values & values.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones))
            values = np.concatenate((values[~ones], values[ones]))
        return cls(planes, len(ids))

    def to_bytes(self) -> bytes:
        body = pa.compress(b"".join(plane.tobytes() for plane in self._packed), codec="zstd", asbytes=True)
        return _MAGIC + struct.pack("<QI", self.length, len(self._packed)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a token file")
        length, levels = struct.unpack_from("<QI", data, 4)
        size = -(-length // 8)
        body = pa.decompress(data[16:], decompressed_size=size * levels, codec="zstd", asbytes=True)
        return cls([np.frombuffer(body, np.uint8, size, size * k) for k in range(levels)], length)

    def _ones(self, level: int) -> np.ndarray:
        return np.unpackbits(self._packed[level], count=self.length).view(bool)

    def _rank(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        if self._ranks is None:
            self._ranks = [np.concatenate(([0], np.cumsum(np.bitwise_count(plane), dtype=np.int64)))
                           for plane in self._packed]
        byte, rest = divmod(place, 8)
        ones = int(self._ranks[level][byte])
        return ones + (int(self._packed[level][byte]) >> (8 - rest)).bit_count() if rest else ones

    def _zeros(self, level: int) -> int:
        return self.length - self._rank(level, self.length)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.length, np.uint32 if len(self._packed) > 16 else np.uint16)
        for k in reversed(range(len(self._packed))):
            ones = self._ones(k)
            zeros = self.length - int(np.count_nonzero(ones))
            above = np.empty_like(values)
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | values.dtype.type(1 << (len(self._packed) - 1 - k))
            values = above
        return values.astype("<u4")

    def access(self, place: int) -> int:
        """The id at one place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for k in range(len(self._packed)):
            ones = self._rank(k, place)
            bit = self._rank(k, place + 1) - ones
            value = 2 * value + bit
            place = self._zeros(k) + ones if bit else place - ones
        return value

    def _span(self, token: int, low: int, high: int) -> tuple[int, int]:
        if token >> len(self._packed):
            return 0, 0
        for k in range(len(self._packed)):
            a, b = self._rank(k, low), self._rank(k, high)
            if token >> (len(self._packed) - 1 - k) & 1:
                low, high = self._zeros(k) + a, self._zeros(k) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """How often an id occurs in [low, high)."""
        low, high = self._span(token, low, self.length if high is None else high)
        return high - low

    def places(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        low, high = self._span(token, 0, self.length)
        found = np.arange(low, high)
        for k in reversed(range(len(self._packed))):
            if not len(found):
                break
            ones = self._ones(k)
            if token >> (len(self._packed) - 1 - k) & 1:
                found = np.flatnonzero(ones)[found - self._zeros(k)]
            else:
                found = np.flatnonzero(~ones)[found]
        return np.sort(found)


def write_token_files(docs: DataFrame, vocabulary_json: str, end_id: int = 2, path: str | None = None,
                      shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Write the ids of all documents, each closed by ``end_id``, in ascending id order; returns the folder.

    Rows with null ids come first; rows that repeat an id stay next to each
    other. A null or empty text is its end id alone. A file holds one shard: a
    wavelet matrix with the ids and lengths of its documents. Spark's writer
    commits the files, so a lost executor leaves no half-written shard.
    """
    path = path or f"{work_dir(docs.sparkSession)}/token-files/{uuid.uuid4().hex}"
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary_json})

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = remembered_tokenizer(shared.value)
        end = np.asarray([end_id], "<u4")
        part, number, docs_in, ids_in = None, 0, [], []

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids_in))
            lengths = [len(ids) for ids in ids_in]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([sum(lengths)], pa.int64()),
                 pa.array([docs_in], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([matrix.to_bytes()], pa.binary())],
                names=["part", "number", "n_tokens", "ids", "lengths", "matrix"])

        held = 0
        for batch in in_chunks(batches):
            part = batch.column("part")[0].as_py()
            for doc, ids in zip(batch.column("id").to_pylist(), tokenizer.encode(batch.column("text"))):
                docs_in.append(doc)
                ids_in.append(np.concatenate((ids, end)))
                held += len(ids) + 1
                if held >= shard_tokens:
                    yield close()
                    number, docs_in, ids_in, held = number + 1, [], [], 0
        if ids_in:
            yield close()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
     .select("id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(shards, "part int, number int, n_tokens long, ids array<long>, lengths array<long>, matrix binary")
     .write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path))
    return path


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document from the files: id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.parquet(path)
    before = (files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
              .withColumn("part_start", F.coalesce(
                  F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("part", "part_start"))
    starts = (files.select("part", "number", "n_tokens").join(before, "part")
              .select("part", "number", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(
                  Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))).alias("shard_start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, docs, lengths, data = (batch.column(name)[row].as_py() for name in
                                                     ("part", "number", "ids", "lengths", "matrix"))
                ids = WaveletMatrix.from_bytes(data).decode()
                edges = np.concatenate(([0], np.cumsum(lengths)))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), part, np.int32)), pa.array(np.full(len(docs), number, np.int32)),
                     pa.array(docs, pa.int64()), pa.array(edges[:-1]), pa.array(lengths, pa.int64()),
                     pa.array(sums, pa.int64())],
                    names=["part", "number", "id", "place", "n_tokens", "ids_crc32"])

    rows = files.select("part", "number", "ids", "lengths", "matrix").mapInArrow(
        unpack, "part int, number int, id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
