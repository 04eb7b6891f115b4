"""Deterministic row hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _hashable(t: DataType) -> bool:
    if isinstance(t, MapType):
        return False
    if isinstance(t, ArrayType):
        return _hashable(t.elementType)
    if isinstance(t, StructType):
        return all(_hashable(f.dataType) for f in t.fields)
    return True


def row_hash(df: DataFrame, seed: int | None = None) -> Column:
    """A 64-bit hash of a row's values (and ``seed``), the same on every run
    and every retry of a task, whatever the partitioning.

    Map columns, which Spark cannot hash, are left out; rows differing only
    in them hash alike, which only matters where distinct rows must differ.
    """
    cols = [F.col(f"`{f.name}`") for f in df.schema.fields if _hashable(f.dataType)]
    parts = ([F.lit(seed)] if seed is not None else []) + cols
    return F.xxhash64(*parts) if parts else F.lit(0).cast("bigint")
