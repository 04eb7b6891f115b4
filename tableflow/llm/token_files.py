"""Token ids of a corpus in one long array, with compressed document bounds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.chunked_bpe import slices
from tableflow.llm.words import shared_encoder


class EliasFano:
    """A non-decreasing sequence of ``n`` integers below ``2**63`` in about
    ``2 + log2(range / n)`` bits each.

    The low bits of each value are packed side by side; the high bits are
    unary: value ``i`` sets bit ``high + i``.  So the place of the ``i``-th
    set bit gives value ``i`` back.  A count of set bits per block of 512
    bytes leads ``select`` to the right block without reading the others.
    """

    BLOCK = 512

    def __init__(self, raw: bytes):
        n, first, low_bits, high_bytes = np.frombuffer(raw, "<i8", 4).tolist()
        self.n, self.first, self.low_bits = n, first, low_bits
        self.high = np.frombuffer(raw, np.uint8, high_bytes, 32)
        self.low = np.frombuffer(raw, np.uint8, offset=32 + high_bytes)
        ones = np.bitwise_count(np.pad(self.high, (0, -len(self.high) % self.BLOCK)).reshape(-1, self.BLOCK))
        self.before = np.append(0, np.cumsum(ones.sum(axis=1, dtype=np.int64)))

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n, first = len(values), int(values[0]) if len(values) else 0
        rest = (values - first).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(places[-1]) // 8 + 1) if n else 0, np.uint8)
        np.bitwise_or.at(high, places >> 3, (1 << (places & 7)).astype(np.uint8))
        low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        head = np.array([n, first, low_bits, len(high)], "<i8").tobytes()
        return head + high.tobytes() + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()

    def _value(self, i: np.ndarray, place: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 if self.low_bits else np.zeros((len(i), 0))
        low = (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return self.first + ((place - i) << self.low_bits) + low

    def select(self, i: int) -> int:
        """Value ``i``, from the one block that holds its bit."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * self.BLOCK : (block + 1) * self.BLOCK], bitorder="little")
        place = block * self.BLOCK * 8 + np.flatnonzero(bits)[i - self.before[block]]
        return int(self._value(np.array([i]), np.array([place]))[0])

    def values(self) -> np.ndarray:
        place = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return self._value(np.arange(self.n), place)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts and write their ids in ascending order of ``key``.

    The files are Parquet tables of segments.  A segment is a run of
    documents: ``ids`` holds their ids one after the other, each document
    with ``end_id`` at its end, as little-endian integers of ``id_bytes``
    bytes; ``bounds`` holds where each document starts and the last one ends,
    and ``keys`` the documents' keys, both as ``EliasFano``.  Segments are in
    order by (``part``, ``segment``).

    A null text is an empty one, which is its end id alone.  Rows with a null
    key come first, counted in ``null_keys``.  Repeated rows are written as
    often as they come.  An empty table gives an empty file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = shared_encoder(shared.value), TaskContext.get().partitionId(), 0
        small = max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 2**16
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for some in slices(batch, "text", 2_000_000):
                coded = [ids + end for ids in encoder.encode(some.column("text").to_pylist())]
                bounds = np.cumsum([0, *(len(ids) // 4 for ids in coded)])
                ids = np.frombuffer(b"".join(coded), "<u4").astype("<u2" if small else "<u4")
                keys = some.column("key").drop_null().to_numpy()
                row = {
                    "part": part, "segment": segment, "n_docs": len(coded), "n_ids": len(ids),
                    "null_keys": len(coded) - len(keys), "id_bytes": ids.itemsize, "ids": ids.tobytes(),
                    "bounds": EliasFano.pack(bounds), "keys": EliasFano.pack(keys),
                }
                yield pa.RecordBatch.from_pylist([row], schema=SEGMENTS)
                segment += 1

    rows = docs.select(
        F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    rows.mapInArrow(run, SEGMENTS_SQL).write.parquet(path)


SEGMENTS = pa.schema(
    [(c, pa.int64()) for c in ("part", "segment", "n_docs", "n_ids", "null_keys", "id_bytes")]
    + [(c, pa.binary()) for c in ("ids", "bounds", "keys")]
)
SEGMENTS_SQL = ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'binary'}" for f in SEGMENTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``key``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers,
    end id included) and their ``ids_crc32``.  Unused columns are pruned only
    after decoding, so drop ``ids`` early where it isn't needed."""
    segments = spark.read.schema(SEGMENTS_SQL).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                at = EliasFano(row["bounds"]).values()
                each = [ids[a:b] for a, b in zip((at[:-1] * 4).tolist(), (at[1:] * 4).tolist())]
                keys = [None] * row["null_keys"] + EliasFano(row["keys"]).values().tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(each), pa.int64()),
                        pa.array([row["segment"]] * len(each), pa.int64()),
                        pa.array(keys, pa.int64()),
                        pa.array(at[:-1], pa.int64()),
                        pa.array(np.diff(at), pa.int64()),
                        pa.array([zlib.crc32(i) for i in each], pa.int64()),
                        pa.array(each, pa.binary()),
                    ],
                    names=["part", "segment", "key", "start", "n_tokens", "ids_crc32", "ids"],
                )

    docs = segments.mapInArrow(
        run, "part bigint, segment bigint, key bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
    )
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    before = sizes.withColumn("inside", inside).join(parts, "part")
    before = before.select("part", "segment", (F.col("before_part") + F.col("inside")).alias("before"))
    docs = docs.join(before, ["part", "segment"])
    return docs.select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
