"""Removal of passages that occur earlier in a corpus, exact to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.chunked_bpe import slices
from tableflow.llm.storage import materialize
from tableflow.llm.window_runs import CORE, window_runs

_RUNS = ["core", "whole", "id", "start", "stop"]
_RUNS_SQL = "core bigint, whole bigint, id bigint, start bigint, stop bigint, state int"
#: States of a run: not compared yet; seen earlier; its heart also stands in other surroundings.
_NEW, _SEEN, _OPEN = 0, 1, 2


def _batch(rows: np.ndarray, state: np.ndarray | int) -> pa.RecordBatch:
    columns = [pa.array(rows[:, i]) for i in range(5)]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(np.broadcast_to(np.asarray(state, np.int32), len(rows)))], names=[*_RUNS, "state"]
    )


def _seen_before(rows: np.ndarray) -> np.ndarray:
    """Which of the sorted rows follow one of equal ``core`` and ``whole`` that
    starts earlier."""
    new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
    first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return (rows[:, 2:4] != first[:, 2:4]).any(axis=1)


def _sorted(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]


def _merged(rows: np.ndarray) -> np.ndarray:
    """Runs that follow each other in a document as one."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2]))]
    begins = np.append(True, (rows[1:, 2] != rows[:-1, 2]) | (rows[1:, 3] > rows[:-1, 4]))
    at = np.flatnonzero(begins)
    out = rows[at].copy()
    out[:, 4] = np.maximum.reduceat(rows[:, 4], at) if len(at) else out[:, 4]
    out[:, 0] = out[:, 2] * 0x9E3779B1 + out[:, 3]  # spreads them over the partitions
    return out


def _single_windows(part: pa.RecordBatch, width: int) -> np.ndarray:
    """Each window of the texts as a run.  The texts are hashed as one, and
    windows that reach over two of them are left out."""
    texts = part.column("text").to_pylist()
    ids, at, heart = (part.column(c).to_numpy() for c in ("id", "at", "heart"))
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(sizes - width + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    runs = window_runs(b"".join(texts), width, width)[(np.cumsum(sizes) - sizes)[owner] + within]
    start = at[owner] + within
    return np.stack([runs[:, 0], runs[:, 1] ^ heart[owner], ids[owner], start, start + 1], axis=1)


def _runs(texts: DataFrame, width: int, core: int) -> DataFrame:
    """All runs of the texts (``id``, ``at``, ``heart``, ``text``), which begin
    at ``at`` in their documents, around hearts of ``core`` bytes.  Only texts
    of the same ``heart`` can have equal runs.  Runs that come again
    among the texts at hand are settled on the spot, so a passage of very many
    documents reaches the shuffle once per batch and not once per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                found = [_single_windows(part, width) if core == width else np.zeros((0, 5), np.int64)]
                places = (part.column(c).to_pylist() for c in ("id", "at", "heart"))
                for key, at, heart, text in zip(*places, part.column("text")) if core < width else ():
                    runs = window_runs(text.as_py(), width, core)
                    runs[:, 1] ^= heart
                    runs[:, 2:] += at
                    found.append(np.insert(runs, 2, key, axis=1))
                rows = _sorted(np.concatenate(found))
                if len(rows):
                    seen = _seen_before(rows)
                    yield _batch(rows[~seen], _NEW)
                    if seen.any():
                        yield _batch(_merged(rows[seen]), _SEEN)

    return texts.select("id", "at", "heart", "text").mapInArrow(run, _RUNS_SQL)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs that come sorted by heart, content and place.

    A run whose heart occurs once is dropped: it holds no repeated window.  Of
    equal runs, all but the first are seen earlier.  First runs with equal
    hearts but different content stay open.  Only the first run of the current content
    and of the current heart are held, however many rows they have.
    """
    heart = content = None  # first row of the current heart, and of the current content
    told = False  # whether the current heart's first row was handed on as open
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy() for i in range(5)], axis=1)
        state = batch.column(5).to_numpy()
        if (state == _SEEN).any():
            yield _batch(rows[state == _SEEN], _SEEN)
            rows = rows[state == _NEW]
        if not len(rows):
            continue
        carried = [r for r in (heart, content) if r is not None]
        if len(carried) == 2 and (heart == content).all():
            carried = carried[:1]
        every = np.concatenate([np.array(carried, np.int64).reshape(-1, 5), rows])
        old = len(carried)
        new_heart = np.append(True, every[1:, 0] != every[:-1, 0])
        new_content = new_heart | np.append(True, every[1:, 1] != every[:-1, 1])
        seen = _seen_before(every)
        seen[:old] = False
        if seen.any():
            yield _batch(_merged(every[seen]), _SEEN)
        group = np.cumsum(new_heart) - 1
        contents = np.bincount(group, new_content)
        still = new_content & (contents[group] > 1)
        still[:old] = False
        if old and contents[0] > 1 and not told:
            still[0] = True
        if still.any():
            yield _batch(every[still], _OPEN)
        last = group == group[-1]
        told = bool(contents[-1] > 1)
        heart = every[np.flatnonzero(last)[0]]
        content = every[np.flatnonzero(new_content)[-1]]


def _compared(runs: DataFrame) -> DataFrame:
    return runs.repartition("core").sortWithinPartitions(*_RUNS[:4]).mapInArrow(_compare, _RUNS_SQL)


def _open_windows(runs: DataFrame, docs: DataFrame, width: int, core: int) -> DataFrame:
    """The windows of the open ``runs`` in shorter runs, around hearts of
    ``core`` bytes."""
    still = runs.where(F.col("state") == _OPEN).select("id", "start", "stop", F.col("core").alias("heart"))
    cut = F.expr(f"substring(text, cast(start + 1 as int), cast(stop - start + {width - 1} as int))")
    still = still.join(docs.select("id", "text"), "id").select("id", F.col("start").alias("at"), "heart", cut.alias("text"))
    return _runs(still, width, core)


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """(``id``, ``start``, ``stop``): strings of ``width`` bytes that start at
    ``start`` to ``stop - 1`` in text ``id`` and also start earlier, in a
    smaller id or further ahead in the same text.  Spans may overlap.

    A suffix array restricted to prefixes of ``width`` bytes would show them
    as neighbours.  Sorting every suffix isn't needed for that.  The first
    pass orders them by one digit, the hash of a piece that the window's own content
    picks out, and handles neighbouring suffixes with the same piece as one
    run.  Runs with a digit of their own are dropped; equal runs are settled
    together.  Only runs that are equal in part, at the edges of repeated passages
    or around a shorter piece that many texts share, go through the next pass.
    It cuts them into shorter runs around longer pieces, which part again over
    all tasks; in the last pass the piece is the whole window.  Each pass reads
    sorted rows as a stream.
    """
    zero = F.lit(0).cast("bigint")
    runs = _compared(_runs(docs.withColumns({"at": zero, "heart": zero}), width, CORE))
    runs = materialize(runs, "text-runs")
    finer = materialize(_compared(_open_windows(runs, docs, width, width - (width - CORE) // 4)), "finer-runs")
    every = runs.union(finer).union(_compared(_open_windows(finer, docs, width, width)))
    return every.where(F.col("state") == _SEEN).select("id", "start", "stop")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 100) -> DataFrame:
    """``docs`` with ``kept_bytes``, the text in UTF-8 without each byte that a
    repeated string of ``width`` bytes covers; and ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of gaps.

    The first occurrence of a passage stays, by ``key`` and then by place.
    Strings are judged in the given texts, not in what is left of them, and
    never reach over two documents.  A null text counts as empty.  Rows that share
    a key and text count as one document, so none of them is its copy; rows
    without a key are kept whole.  Columns with the names of the results are
    replaced.
    """
    added = ("kept_bytes", "n_bytes", "n_removed", "n_spans")
    docs = docs.withColumns({"_id": F.col(key).cast("bigint"), "_text": F.coalesce(F.col(text), F.lit("")).cast("binary")})
    texts = docs.select(F.col("_id").alias("id"), F.col("_text").alias("text")).where("id is not null")
    spans = repeated_windows(texts, width).groupBy("id").agg(
        F.sort_array(F.collect_list("start")).alias("_starts"), F.sort_array(F.collect_list("stop")).alias("_stops")
    )

    @F.pandas_udf("kept_bytes binary, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for value, begin, end in zip(texts, starts, stops):
            if begin is None:
                out.append((value, 0, 0))
                continue
            change = np.zeros(len(value) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, end + (width - 1), -1)
            gone = np.cumsum(change[:-1]) > 0
            gaps = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((np.frombuffer(value, np.uint8)[~gone].tobytes(), int(gone.sum()), gaps))
        return pd.DataFrame(out, columns=["kept_bytes", "n_removed", "n_spans"])

    joined = docs.join(spans.withColumnRenamed("id", "_id"), "_id", "left")
    # Spark copies a deterministic function into each filter on its results and runs it again there.
    joined = joined.withColumn("_cut", cut.asNondeterministic()("_text", "_starts", "_stops"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*added, "_id", "_text")]
    return joined.select(
        *kept, "_cut.kept_bytes", F.octet_length("_text").cast("bigint").alias("n_bytes"), "_cut.n_removed", "_cut.n_spans"
    )
