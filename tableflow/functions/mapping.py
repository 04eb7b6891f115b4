"""Caller-supplied row logic: one-to-one maps, one-to-many maps and filters.

Each takes either column expressions - planned by Catalyst and run in
generated code - or, for logic expressions cannot state, a Python function
over pandas batches, run through Arrow in the Python workers beside each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

BatchMap = Callable[[pd.DataFrame], pd.DataFrame]


def map_rows(df: DataFrame, mapping: Mapping[str, Column] | BatchMap, schema: StructType | str | None = None) -> DataFrame:
    """One output row per input row.

    ``mapping`` is either ``{name: expression}`` or a function from a pandas
    batch to a pandas batch of the same length with columns matching
    ``schema``.
    """
    if callable(mapping):
        if schema is None:
            raise ValueError("a callable mapping needs an output schema")

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = mapping(batch)
                if len(out) != len(batch):
                    raise ValueError("a row mapping must return one row per input row")
                yield out

        return df.mapInPandas(run, schema)
    return df.select(*[e.alias(n) for n, e in mapping.items()])


def flat_map_rows(
    df: DataFrame,
    variants: Sequence[Mapping[str, Column]] | BatchMap,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Zero or more output rows per input row.

    ``variants`` is either a list of ``{name: expression}`` mappings with the
    same names - each input row yields one row per mapping, in a single
    ``Generate`` node with no shuffle - or a function from a pandas batch to
    a pandas batch of any length with columns matching ``schema``.
    """
    if callable(variants):
        if schema is None:
            raise ValueError("a callable mapping needs an output schema")
        fn = variants
        return df.mapInPandas(lambda batches: (fn(b) for b in batches), schema)
    names = list(variants[0].keys())
    structs = [F.struct(*[v[n].alias(n) for n in names]) for v in variants]
    return df.select(F.inline(F.array(*structs)))


def filter_rows(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Rows for which ``predicate`` is true; false and null drop the row.

    A column predicate is pushed down like any filter.  A callable receives a
    pandas batch of all columns and returns a boolean Series; it runs as a
    vectorized pandas UDF.
    """
    if isinstance(predicate, Column):
        return df.filter(predicate)
    fn = predicate

    @F.pandas_udf(BooleanType())
    def keep(rows: pd.DataFrame) -> pd.Series:
        return fn(rows).astype("boolean")

    return df.filter(keep(F.struct(*[F.col(c) for c in df.columns])) == F.lit(True))
