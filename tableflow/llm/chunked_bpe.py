"""Encoding and decoding of whole texts with reuse of chunks that texts share."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tableflow.llm.words import shared_encoder

#: Bytes over which the rolling hash looks, and the mean length of a chunk.
ROLLING_BYTES = 16
MEAN_CHUNK_BYTES = 256

_MIX = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64)


def chunk_cuts(text: bytes) -> list[int]:
    """Where to cut a text: after each position at which a rolling hash of the
    last bytes is zero in its low bits.

    A cut depends on the bytes just before it only, so texts that share a
    passage are cut alike within it, wherever it stands.
    """
    if len(text) <= ROLLING_BYTES:
        return []
    total = np.cumsum(_MIX[np.frombuffer(text, np.uint8)], dtype=np.uint64)
    rolling = total[ROLLING_BYTES:] - total[:-ROLLING_BYTES]
    rolling = (rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (np.flatnonzero(rolling % np.uint64(MEAN_CHUNK_BYTES) == 0) + ROLLING_BYTES + 1).tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk and mends the joins.

    The part of a chunk between its first and its last white space is encoded
    once and kept, up to ``max_bytes`` of chunks.  What lies around a cut may
    be half a word on either side, whose ids on their own would be wrong.  So
    the join grows to the nearest white space on both sides and is encoded
    again; from white space on, the tokenizer starts afresh, and the ids
    agree with those of the whole text.
    """

    def __init__(self, tokenizer_json: str, max_bytes: int = 32_000_000):
        self.words = shared_encoder(tokenizer_json)
        self.max_bytes = max_bytes
        self._chunks: dict[bytes, bytes] = {}
        self._held = 0

    def _parts(self, text: bytes) -> list[tuple[bytes, bool]]:
        """The text in order as (bytes, whether they are a chunk's inside)."""
        parts, join, start = [], b"", 0
        for end in [*chunk_cuts(text), len(text)]:
            chunk = text[start:end]
            start = end
            head = chunk.split(None, 1)[0] if chunk and not chunk[:1].isspace() and chunk.strip() else b""
            if len(head) == len(chunk):
                join += chunk
                continue
            tail = b"" if chunk[-1:].isspace() else chunk.rsplit(None, 1)[-1]
            inside = chunk[len(head) : len(chunk) - len(tail)]
            parts += [(join + head, False), (inside, True)]
            join = tail
        return [*parts, (join, False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self._held > self.max_bytes:
            self._chunks.clear()
            self._held = 0
        cut = [self._parts(t) for t in texts]
        new = list({part for parts in cut for part, inside in parts if inside and part not in self._chunks})
        self._held += sum(map(len, new))
        self._chunks.update(zip(new, self.words.encode(new)))
        joins = list({part for parts in cut for part, inside in parts if not inside})
        mended = dict(zip(joins, self.words.encode(joins)))
        return [b"".join([self._chunks[p] if inside else mended[p] for p, inside in parts]) for parts in cut]


@functools.lru_cache(maxsize=1)
def shared_chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this process, so that its tasks share their chunks."""
    return ChunkEncoder(tokenizer_json)


class Decoder:
    """Texts of token ids, special tokens included, as ``decode`` gives them."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.tokens = None
        if tokenizer.decoder is None:  # then a text is its tokens with spaces between
            vocab = tokenizer.get_vocab(with_added_tokens=True)
            self.tokens = [""] * (max(vocab.values()) + 1)
            for token, i in vocab.items():
                self.tokens[i] = token

    def decode(self, ids: list[int]) -> str:
        if self.tokens is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with the ids of each whole text in column ``token_ids`` and
    their number in ``n_tokens``; with ``decode``, also the text that the ids
    stand for in ``decoded`` and the ids in decimal, with one space between
    them, in ``decimal_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  A null text
    counts as empty and has no ids.  Columns of these names are replaced; all
    other columns and rows, repeated rows too, stay as they are.  Rows stay
    in their partition: chunks are shared among the texts of one process,
    so no text is shuffled.
    """
    added = ["token_ids", "n_tokens"] + ["decoded", "decimal_ids"] * decode
    kept = docs.drop(*[c for c in added if c != text])
    source = next(f.name for f in docs.schema if f.name.lower() == text.lower())
    kept = kept.withColumn("_utf8", F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).cast("binary"))
    fields = [f for f in kept.schema.fields if f.name != "_utf8"]
    schema = StructType(
        fields
        + [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
        + [StructField("decoded", BinaryType()), StructField("decimal_ids", StringType())] * decode
    )
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_chunk_encoder(shared.value)
        decoder = Decoder(encoder.words.tokenizer)
        for batch in batches:
            for part in slices(batch, "_utf8", 1_000_000):
                ids = encoder.encode(part.column("_utf8").to_pylist())
                columns = [part.column(f.name) for f in fields]
                columns += [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                if decode:
                    numbers = [np.frombuffer(i, "<u4").tolist() for i in ids]
                    columns.append(pa.array([decoder.decode(n).encode() for n in numbers], pa.binary()))
                    columns.append(pa.array([" ".join(map(str, n)) for n in numbers], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    out = kept.mapInArrow(run, schema)
    return out.withColumn("decoded", F.col("decoded").cast("string")) if decode else out


def slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes in ``column``, so
    that memory does not follow the batch size; a longer row stands alone."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
