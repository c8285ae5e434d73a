"""Token ids in wavelet-matrix files.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit of the
largest id.  From the highest bit on, each plane holds that bit of every id,
and the ids then move to the next plane with all zeros before all ones.  With
running counts of ones, the planes answer from the same bytes which id stands at
a place, how often an id occurs in a range, and where it occurs.

A file is Parquet with one row per shard of about a million ids, so Spark
commits, compresses and reads it on any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decimal_analytics.llm.common import read_table
from decimal_analytics.llm.tokens import default_tokenizer, word_encoder
from decimal_analytics.session import fresh_dir

END_ID = 2
SHARD_IDS = 1 << 20
# Bits between two running counts of ones.
STRIDE = 512
SHARDS = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("n", pa.int64()),
        ("zeros", pa.list_(pa.int64())),
        ("planes", pa.binary()),
        ("ranks", pa.binary()),
    ]
)
SHARDS_DDL = (
    "part int, first long, doc_ids array<long>, lengths array<long>, n long, "
    "zeros array<long>, planes binary, ranks binary"
)


@dataclass
class WaveletMatrix:
    """Ids as bit-planes, highest bit first, with the number of zeros of each plane."""

    n: int
    zeros: list[int]
    planes: np.ndarray  # planes x bytes, lowest bit of a byte first
    ranks: np.ndarray  # planes x running counts of ones before every STRIDE-th bit

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n, planes, zeros = len(ids), [], []
        width = max(1, int(ids.max()).bit_length()) if n else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for shift in range(width - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate((low, ids[ones]))
        packed = np.array(planes, np.uint8)
        return cls(n, zeros, packed, cls._running(packed))

    @staticmethod
    def _running(planes: np.ndarray) -> np.ndarray:
        step = STRIDE // 8
        padded = np.pad(planes, ((0, 0), (0, -planes.shape[1] % step)))
        counts = np.bitwise_count(padded).reshape(len(planes), -1, step).sum(2, dtype=np.uint32)
        return np.pad(np.cumsum(counts, 1, dtype=np.uint32), ((0, 0), (1, 0)))

    def to_row(self) -> dict:
        return {"n": self.n, "zeros": self.zeros, "planes": self.planes.tobytes(), "ranks": self.ranks.tobytes()}

    @classmethod
    def from_row(cls, row: dict) -> WaveletMatrix:
        width = len(row["zeros"])
        planes = np.frombuffer(row["planes"], np.uint8).reshape(width, -1)
        return cls(row["n"], row["zeros"], planes, np.frombuffer(row["ranks"], np.uint32).reshape(width, -1))

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // STRIDE
        bits = np.unpackbits(self.planes[plane, block * STRIDE // 8 : (end + 7) // 8], bitorder="little")
        return int(self.ranks[plane, block]) + int(bits[: end - block * STRIDE].sum())

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) bit of that value in a plane."""
        before = self.ranks[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * STRIDE - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        part = self.planes[plane, block * STRIDE // 8 : (block + 1) * STRIDE // 8]
        places = np.flatnonzero(np.unpackbits(part, bitorder="little") == bit)
        return block * STRIDE + int(places[k - int(before[block])])

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.planes[plane, place // 8]) >> place % 8 & 1
            ones = self._ones(plane, place)
            value, place = value << 1 | bit, zeros + ones if bit else place - ones
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the ids of a range that equal ``token`` stand after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones(plane, start), self._ones(plane, stop)
            if token >> len(self.zeros) - 1 - plane & 1:
                start, stop = zeros + low, zeros + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of an id in a range."""
        low, high = self._range(token, start, self.n if stop is None else stop)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Place of the k-th (from 0) occurrence of an id."""
        low, high = self._range(token, 0, self.n)
        if not 0 <= k < high - low:
            raise IndexError(f"id {token} occurs {high - low} times")
        place = low + k
        for plane in range(len(self.zeros) - 1, -1, -1):
            bit = token >> len(self.zeros) - 1 - plane & 1
            place = self._select(plane, bit, place - self.zeros[plane] * bit)
        return place

    def decode(self) -> np.ndarray:
        """All ids in their order."""
        ids = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for plane in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.n, bitorder="little").astype(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[: self.zeros[plane]]
            before[ones] = ids[self.zeros[plane] :] | ids.dtype.type(1 << len(self.zeros) - 1 - plane)
            ids = before
        return ids


def write_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts, end each with ``end_id`` and write them in ascending doc_id order.

    A null or empty text gives the end id alone; null ids come first and
    repeated rows are written as separate documents.  A shard holds whole
    documents: it is closed by the document that fills it.
    """
    name = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_encoder(name), TaskContext.get().partitionId(), 0
        doc_ids, parts, n = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"))
            row = {"part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in parts]}
            return pa.RecordBatch.from_pylist([row | matrix.to_row()], SHARDS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id.as_py())
                parts.append(encoder.encode(text.as_py()) + end)
                n += len(parts[-1]) // 4
                if n >= SHARD_IDS:
                    yield shard()
                    doc_ids, parts, first, n = [], [], first + n, 0
        if parts:
            yield shard()

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = own.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, SHARDS_DDL).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_row(row).decode().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "own_start": starts + row["first"],
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    }
                )

    shards = spark.read.schema(SHARDS_DDL).parquet(path)
    documents = shards.mapInArrow(decode, "part int, doc_id long, own_start long, n_tokens long, ids_crc32 long")
    sizes = shards.groupBy("part").agg(F.sum("n").alias("n"))  # one row per written file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of all documents to new files and read the documents back from them."""
    path = fresh_dir(spark, "token-ids")
    write_ids(read_table(spark, tables, "documents"), path)
    return read_documents(spark, path)
