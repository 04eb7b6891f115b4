"""Set operations.  Columns match by position and take the left names.

Null equals null in all four, as in SQL set operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _align(left: DataFrame, right: DataFrame) -> DataFrame:
    """Right side renamed by position to the left names (types must agree)."""
    if len(left.columns) != len(right.columns):
        raise ValueError("set operations need the same number of columns")
    return right.toDF(*left.columns)


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """All left rows followed by all right rows; duplicates kept."""
    return left.union(_align(left, right))


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return left.intersect(_align(left, right))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows absent from the right: [1,1,2,2] - [2] = [1]."""
    return left.subtract(_align(left, right))


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows absent from the right, duplicates kept: [1,1,2,2] - [2] = [1,1].

    A left anti join on null-safe equality of every column.  Both sides are
    shuffled for the join alone, so Spark can split a row that is very frequent on
    the left; copies on the right change nothing.
    """
    r = _align(left, right)
    l2 = left.alias("__l")
    r2 = r.alias("__r")
    cond = None
    for c in left.columns:
        term = F.col(f"__l.`{c}`").eqNullSafe(F.col(f"__r.`{c}`"))
        cond = term if cond is None else cond & term
    return l2.join(r2, cond, "left_anti").select(*[F.col(f"__l.`{c}`").alias(c) for c in left.columns])
