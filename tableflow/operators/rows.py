"""Row filters, sampling, ordering and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableflow.functions import hashing

OrderSpec = str | Column


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where ``condition`` is true; false and null are dropped.

    ``condition`` is a column expression or SQL text such as ``"age > 30"``;
    both become a Catalyst ``Filter`` that is pushed into the scan.
    """
    return df.filter(condition)


def sample_rows(
    df: DataFrame,
    fraction: float = 0.5,
    seed: int | None = None,
    repeatable: bool = False,
) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The default is Spark's Bernoulli sampler, which depends on how rows are
    split into partitions.  With ``repeatable=True`` a row is kept when a
    64-bit hash of the seed and all its values falls below the fraction, so
    the same input and seed give the same rows whatever the partitioning
    (identical rows are then kept or dropped together).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if not repeatable:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    h = hashing.row_hash(df, 0 if seed is None else seed)
    # Map the signed 64-bit hash onto [0, 1).
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return df.filter(u < F.lit(fraction))


def sort_rows(df: DataFrame, *order: OrderSpec) -> DataFrame:
    """Global sort (range-partitioned shuffle, then a per-partition sort)."""
    return df.orderBy(*order)


def sort_desc(df: DataFrame, column: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Largest first, nulls last.

    A global sort range-partitions on its sort key, and one value can never
    be split across ranges: a value shared by a large share of the rows
    would leave one task with all of them.  ``tiebreak`` columns (ascending)
    make the key near unique so the ranges come out even; rows tied on
    ``column`` have no required order, so this changes no valid result.
    """
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(c).asc() for c in tiebreak])


def sort_asc(df: DataFrame, column: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Smallest first by code point, nulls first; ``tiebreak`` as in
    ``sort_desc``."""
    return df.orderBy(F.col(column).asc_nulls_first(), *[F.col(c).asc() for c in tiebreak])


def take_rows(df: DataFrame, n: int, *order: OrderSpec) -> DataFrame:
    """The first ``n`` rows of ``order``: a top-k.

    ``orderBy`` followed by ``limit`` is planned as ``TakeOrderedAndProject``:
    each partition keeps its own top ``n`` and only those reach the final
    merge, so no global sort of the input happens.
    """
    if not order:
        return df.limit(n)
    return df.orderBy(*order).limit(n)


def first_row(df: DataFrame, *order: OrderSpec) -> DataFrame:
    """The first row of ``order``; an empty input gives no row."""
    return take_rows(df, 1, *order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (null equals null), array columns included."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], *version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` columns.

    Written as ``row_number() ... = 1`` so Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle: each map task already drops the
    older versions it holds, and only candidate rows cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in version])
    rn = "__tableflow_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


KEYS_PER_TASK = 1_000_000
"""Keys that one task counts when repeated ones are looked for."""

MARK_WORDS = 1 << 20
"""Bound of the broadcast marks of repeated keys, in rows of 64 marks each; some 30 MB."""


def latest_where_repeated(df: DataFrame, keys: Sequence[str], *version: str) -> DataFrame:
    """The rows of ``latest_per_key``, for a stored table in which most keys
    occur once.

    Only the keys of all rows are shuffled.  Those found more than once set a
    mark at their hash, and whole rows are shuffled and compared only where
    their key's hash is marked; all others are the latest of their key as they
    are.  Keys that share a mark by chance are compared too, which changes
    nothing.  ``df`` is read three times, so it should be cheap to read.
    """
    tasks = df.count() // KEYS_PER_TASK + 1
    repeated = df.select(*keys).repartition(tasks, *keys).groupBy(*keys).count().filter(F.col("count") > 1)
    mark = F.pmod(F.xxhash64(*keys), F.lit(64 * MARK_WORDS))
    word, bit = F.floor(mark / 64).alias("__word"), (mark % 64).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = repeated.select(word, set_bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    rows = df.withColumn("__word", word).join(F.broadcast(marks), "__word", "left")
    marked = F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))
    once, again = (rows.filter(c).select(df.columns) for c in (~marked, marked))
    return once.unionByName(latest_per_key(again, keys, *version))
