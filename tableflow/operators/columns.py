"""Projections: keep, compute, rename and drop columns.

All of these are narrow ``Project`` nodes; Catalyst collapses chains of them
and prunes the columns they do not use down to the file scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Keep ``columns`` in the given order (names or column expressions)."""
    return df.select(*columns)


def select_aliased(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Project each expression under its output name, in mapping order."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()])


def rename_all(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename every column by position."""
    return df.toDF(*names)


def add_constant(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Append a literal column holding ``value`` on every row."""
    return df.withColumn(name, F.lit(value))


def add_derived(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append (or replace) columns computed from other columns."""
    return df.withColumns(dict(exprs))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; names that do not exist are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; names that do not exist are ignored."""
    return df.drop(*list(names))
