"""Aggregations.

Everything here except ``aggregate_with`` (caller functions) is built from
built-in aggregates, so Spark runs a partial aggregate in each map task and
shuffles only one buffer per key and task: a hot key costs one row per task
in the shuffle, not its full row count.  List-building aggregates hold the
whole group in their result row by definition, and say so in their
docstrings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableflow.functions import hashing

_STATS = ("count", "mean", "stddev", "min", "max")


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of one numeric column.

    One aggregation pass (not ``describe()``, which formats numbers as text),
    unpivoted into ``(summary string, value double)`` rows.  Nulls are
    ignored; the deviation is null below two values.
    """
    c = F.col(column)
    one = df.agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )
    return one.unpivot([], list(_STATS), "summary", "value")


def count_by_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Row count per group in a ``bigint`` column ``count``; null is a group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).count()


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the total row count (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def collect_by_group(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Array of the non-null ``value`` per group; duplicates kept.

    A group whose values are all null gets an empty array.  The array holds
    the whole group, so its size is bounded by the largest group.
    """
    return df.groupBy(*keys).agg(F.collect_list(value).alias(name))


def group_by_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """All values per key, null values kept as null elements.

    ``collect_list`` skips nulls, so each value is wrapped in a struct (never
    null) and unwrapped afterwards.
    """
    wrapped = F.collect_list(F.struct(F.col(value).alias("v")))
    return df.groupBy(key).agg(F.transform(wrapped, lambda s: s["v"]).alias(name))


def pivot_sum(
    df: DataFrame,
    key: Sequence[str] | str,
    pivot: Column | str,
    values: Sequence[str],
    measure: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key and one ``sum(measure)`` column per listed pivot value.

    The value list is explicit, so no extra job discovers it, and the pivot is
    a single hash aggregate of conditional sums.  Rows whose pivot value is
    not listed (or null) count in no column but still create their key's row;
    a cell without contributing non-null measures is null.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = F.col(pivot) if isinstance(pivot, str) else pivot
    names = list(names) if names is not None else list(values)
    aggs = [F.sum(F.when(p == F.lit(v), F.col(measure))).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def pivot_count(
    df: DataFrame,
    key: Sequence[str] | str,
    pivot: Column | str,
    values: Sequence[str],
    names: Sequence[str],
    other: str | None = None,
) -> DataFrame:
    """One row per key and one row-count column per listed pivot value.

    ``other`` (if given) counts every remaining row, null pivot included.
    Empty cells are 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = F.col(pivot) if isinstance(pivot, str) else pivot
    aggs = [F.count_if(F.coalesce(p == F.lit(v), F.lit(False))).alias(n) for v, n in zip(values, names)]
    if other is not None:
        aggs.append(F.count_if(~F.coalesce(p.isin(*values), F.lit(False))).alias(other))
    return df.groupBy(*keys).agg(*aggs)


def _ordered_concat(value: str, order: str) -> Column:
    """Concatenation of ``value`` in ``order`` order, nulls skipped, no separator."""
    return F.expr(f"listagg(`{value}`, '') WITHIN GROUP (ORDER BY `{order}`)")


def reduce_rows(df: DataFrame, sum_column: str, concat_column: str, order: str) -> DataFrame:
    """Combine all rows into one: ``id_sum``, the sum of ``sum_column``, and
    ``names``, the non-null ``concat_column`` values joined in ``order`` order
    with no separator.  An empty input gives one row of nulls.

    The concatenation grows with its input; use it on bounded tables or
    filtered subsets.
    """
    return df.agg(
        F.sum(sum_column).cast("bigint").alias("id_sum"),
        _ordered_concat(concat_column, order).alias("names"),
    )


def fold_rows(df: DataFrame, sum_column: str, concat_column: str, order: str, zero_sum: int = 0, zero_text: str = "") -> DataFrame:
    """As ``reduce_rows`` but starting from a zero value, so an empty input
    gives ``(zero_sum, zero_text)``.  The zero is applied once, not once per
    partition: it must be an identity for the combination to be well defined.
    """
    r = reduce_rows(df, sum_column, concat_column, order)
    return r.select(
        (F.lit(zero_sum).cast("bigint") + F.coalesce(F.col("id_sum"), F.lit(0).cast("bigint"))).alias("id_sum"),
        F.concat(F.lit(zero_text), F.coalesce(F.col("names"), F.lit(""))).alias("names"),
    )


def count_sum_mean(df: DataFrame, column: str) -> DataFrame:
    """Count and sum of the non-null values, merged across tasks, and their mean.

    The (count, sum) pair is the partial-aggregation state each task builds and
    the final aggregate merges; the mean is derived from the merged state, so
    the result does not depend on how rows are split.
    """
    agg = df.agg(F.count(column).alias("n"), F.sum(F.col(column).cast("bigint")).alias("total"))
    return agg.select(
        "n",
        "total",
        F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("mean"),
    )


def collect_in_chunks(df: DataFrame, key: str, value: str, name: str, size: int = 10_000) -> DataFrame:
    """All values per key, nulls kept, in lists of at most ``size``: one row
    per ``key`` and ``chunk``, numbered from 0.

    Lists of whole groups (``group_by_key``) end where a group no longer fits
    into a row.  Here a key with very many rows is dealt out to several tasks by a
    hash of its rows, and each cuts its own share into lists.  The order of the
    values is open; null keys form one group.
    """
    from tableflow.operators.joins import hot_keys

    rows = df.select(F.struct(F.col(key).alias("k")).alias("__key"), F.struct(F.col(value).alias("v")).alias("__value"), hashing.row_hash(df).alias("__hash"))
    hot = F.broadcast(hot_keys(rows.select("__key"), "__key", 100 * size))
    share = F.coalesce(F.pmod("__hash", "__salts"), F.lit(0)).alias("__share")
    rows = rows.join(hot, "__key", "left").select("__key", "__value", share, "__hash")
    number = F.row_number().over(Window.partitionBy("__key", "__share").orderBy("__hash"))
    rows = rows.withColumn("__list", F.floor((number - 1) / F.lit(size)))
    lists = rows.groupBy("__key", "__share", "__list").agg(F.transform(F.collect_list("__value"), lambda s: s["v"]).alias(name))
    chunk = F.row_number().over(Window.partitionBy("__key").orderBy("__share", "__list")) - 1
    return lists.select(F.col("__key.k").alias(key), chunk.alias("chunk"), name)


def concat_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    name: str = "names",
    bucket_width: int = 65536,
) -> DataFrame:
    """Per key, the non-null ``value`` strings joined in ``order`` order
    (an integer column), no separator; null when a key has no non-null value.

    A hot key would otherwise sort its whole group in one task.  Rows are
    first reduced per ``(key, order div bucket_width)`` - partial strings of
    contiguous order ranges, built in parallel - and the final step joins the
    few partial strings of each key in bucket order.  The result row still
    holds the whole string, which is inherent in the output.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    parts = df.groupBy(F.col(key), bucket.alias("__bucket")).agg(_ordered_concat(value, order).alias("__part"))
    return parts.groupBy(key).agg(_ordered_concat("__part", "__bucket").alias(name))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Non-null keys holding at least ``share`` of all rows, with count and share.

    One partial aggregation gives the count of every key, the null key
    included; the total is a scalar subquery summing those counts, so the
    input is aggregated once (Spark reuses the shuffle of the counts) and
    never scanned for a separate total.  At most ``1 / share`` keys qualify.
    """
    counts = df.groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col(key).isNotNull() & (F.col("count") >= F.lit(share) * total)).select(
        key, "count", (F.col("count").cast("double") / total).alias("share")
    )


def aggregate_with(df: DataFrame, zero: tuple, seq_op, comb_op, schema: str) -> DataFrame:
    """Fold rows with caller functions: ``seq_op(state, batch)`` folds a
    pandas batch into a state inside each partition, starting from ``zero``,
    and ``comb_op(state, state)`` merges the per-partition states.

    The states are tuples matching ``schema``.  Each partition yields one
    state, so the final merge - a single group - sees one small row per
    partition, never the rows themselves.  ``zero`` is applied once per
    partition and once in the merge, so it must be an identity of both
    functions (0 for sums, '' for concatenation) for the result not to
    depend on the partitioning.  Use built-in aggregates when they can
    express the fold: they run in generated code, not in Python.
    """
    import pandas as pd
    from pyspark.sql.types import StructType, _parse_datatype_string

    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in st.fields] if isinstance(st, StructType) else ["value"]

    def partial(batches):
        state = zero
        for batch in batches:
            state = seq_op(state, batch)
        yield pd.DataFrame([state], columns=names)

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        state = zero
        for row in states[names].itertuples(index=False, name=None):
            state = comb_op(state, row)
        return pd.DataFrame([state], columns=names)

    partials = df.mapInPandas(partial, schema).withColumn("__group", F.lit(0))
    return partials.groupBy("__group").applyInPandas(merge, schema)
