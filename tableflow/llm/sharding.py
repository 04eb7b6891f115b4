"""A reproducible shuffle of rows into shards of equal row counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableflow.llm.storage import materialize


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random order of the row numbers ``0 .. n - 1``.

    A balanced Feistel network permutes all numbers of an even number of
    bits, at most four times ``n``.  A result outside the range is permuted
    again until it falls inside (cycle walking), so the outcome is one-to-one
    on the range itself.  Only ``n`` and ``seed`` need to be kept.
    """

    n: int
    seed: int
    rounds: int = 6

    @property
    def _half(self) -> int:
        return max(1, (max(self.n - 1, 1).bit_length() + 1) // 2)

    def _mix(self, value: np.ndarray, turn: int) -> np.ndarray:
        x = value + np.uint64((self.seed * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03 + 1) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return (x ^ (x >> np.uint64(31))) & np.uint64(2**self._half - 1)

    def _network(self, x: np.ndarray, back: bool) -> np.ndarray:
        half, mask = np.uint64(self._half), np.uint64(2**self._half - 1)
        left, right = x >> half, x & mask
        for turn in reversed(range(self.rounds)) if back else range(self.rounds):
            if back:
                left, right = right ^ self._mix(left, turn), left
            else:
                left, right = right, left ^ self._mix(right, turn)
        return (left << half) | right

    def _walk(self, numbers, back: bool) -> np.ndarray:
        out = np.array(numbers, np.uint64)
        todo = np.arange(len(out))
        while len(todo):
            out[todo] = self._network(out[todo], back)
            todo = todo[out[todo] >= self.n]
        return out.astype(np.int64)

    def place(self, rows) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(rows, back=False)

    def row(self, places) -> np.ndarray:
        """The row number that went to each place."""
        return self._walk(places, back=True)


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with each row's number in column ``row_number``, from 0 without
    gaps, in the order of the named columns.

    Rows are sorted by range over all partitions and numbered within them;
    the number of rows in earlier partitions, one figure per partition, is
    then added.  The sorted rows are written first: a second sort could draw
    other ranges.  Rows equal in all ``order`` columns may get each other's
    number.
    """
    ranked = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = materialize(ranked.withColumn("_id", F.monotonically_increasing_id()), "numbered-rows")
    split = ranked.withColumn("_part", F.shiftright("_id", 33)).withColumn("_at", F.col("_id").bitwiseAND(2**33 - 1))
    parts = ranked.groupBy(F.shiftright("_id", 33).alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    parts = parts.select("_part", before.alias("_before"))
    numbered = split.join(F.broadcast(parts), "_part")  # one row per partition
    return numbered.withColumn("row_number", F.col("_before") + F.col("_at")).drop("_id", "_part", "_at", "_before")


def assign_shards(df: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``df`` with a ``shard`` (0 to ``shards - 1``) and a ``slot`` for each
    row: place ``p`` of the shuffled order is slot ``p // shards`` of shard
    ``p % shards``.

    Shards differ by one row at most, and slots have no gaps.  Which row holds
    a slot follows from ``Permutation(n, seed).row(slot * shards + shard)``
    without a table.  Columns named ``row_number``, ``shard`` or ``slot`` are
    replaced.  Nulls sort first; repeated rows each get a slot of their own;
    an empty table stays empty.
    """
    rows = number_rows(df.drop("row_number", "shard", "slot"), order)
    order_of_all = Permutation(rows.count(), seed)

    @F.pandas_udf("bigint")
    def place(numbers):
        return pd.Series(order_of_all.place(numbers.to_numpy()))

    placed = rows.withColumn("_place", place("row_number"))
    shard = (F.col("_place") % shards).cast("int")
    slot = F.expr(f"_place div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", slot).drop("_place")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` to one folder per shard, in slot
    order: the files of a shard, by name, follow each other."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
