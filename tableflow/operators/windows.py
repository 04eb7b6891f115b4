"""Window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_sum(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str] | None,
    value: str,
    name: str,
) -> DataFrame:
    """Attach ``sum(value)`` over a window to every row.

    With ``order`` the frame is the default RANGE frame (unbounded preceding
    to current row), so rows tied in the order share one value - a running
    total.  Ordering by the partition key itself makes every row a tie and
    gives the partition total.  Without ``order`` it is the partition total.
    Null partition keys form one group.
    """
    w = Window.partitionBy(*partition)
    if order:
        w = w.orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def partition_total(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """Attach each partition's total of ``value`` to its rows, without a sort.

    Same result as a window sum ordered by its own partition key (null keys
    form one group).  The totals are a partial aggregation; they are joined
    back through the salted ``skew_join`` on a struct of the keys (a struct
    is never null, so null keys still meet their own total), which spreads a
    hot key's rows over several tasks instead of one.
    """
    from tableflow.operators.joins import skew_join

    k = "__partition_key"
    keyed = df.withColumn(k, F.struct(*[F.col(c) for c in partition]))
    totals = keyed.groupBy(k).agg(F.sum(value).alias(name))
    return skew_join(keyed, totals, k, "left").select(*df.columns, name)


def window_collect(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """Attach the partition's list of non-null ``value`` to every row.

    Each row carries the whole list, so the output size is quadratic in the
    partition size; prefer ``aggregates.collect_by_group`` when one row per
    partition is what is wanted.
    """
    return df.withColumn(name, F.collect_list(value).over(Window.partitionBy(*partition)))


def running_sum(
    df: DataFrame,
    partition: str,
    order: str,
    value: str,
    name: str,
    bucket: str = "day",
) -> DataFrame:
    """Running ``sum(value)`` per ``partition`` in ``order`` (a timestamp)
    order; rows tied in ``order`` share one value, and the sum is null until
    a non-null value has been seen.

    A single window over a hot partition would sort all its rows in one task.
    Instead the order axis is cut into ``bucket`` slices (``date_trunc``
    units): the running sum inside each (partition, slice) is a window over
    that slice only, and the total of all earlier slices comes from a small
    table of per-slice totals (one row per partition and slice), joined back
    on both keys.  Null partition keys form one group.
    """
    sl = "__slice"
    d = df.withColumn(sl, F.date_trunc(bucket, F.col(order)))
    inside = Window.partitionBy(partition, sl).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__within", F.sum(value).over(inside))
    totals = df.groupBy(F.col(partition), F.date_trunc(bucket, F.col(order)).alias(sl)).agg(
        F.sum(value).alias("__total")
    )
    before = Window.partitionBy(partition).orderBy(sl).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.withColumn("__prefix", F.sum("__total").over(before)).select(
        F.col(partition).alias("__pk"), F.col(sl).alias("__ps"), "__prefix"
    )
    j = d.join(prefix, d[partition].eqNullSafe(prefix["__pk"]) & (d[sl] == prefix["__ps"]), "left")
    within, pre = F.col("__within"), F.col("__prefix")
    run = F.when(pre.isNull(), within).when(within.isNull(), pre).otherwise(pre + within)
    return j.select(*[d[c] for c in df.columns], run.alias(name))


def adjacent_row(
    df: DataFrame,
    partition: str,
    time: str,
    tiebreak: Sequence[str],
    values: Sequence[str],
    name: str,
    before: bool = False,
    bucket: str = "day",
) -> DataFrame:
    """Attach to every row the ``values`` of the next row of its ``partition``
    in (``time``, ``tiebreak``) order, or of the one before it, as a struct
    called ``name``; null where there is none.

    A window over a hot partition would sort all its rows in one task.  So the
    time axis is cut into ``bucket`` slices (``date_trunc`` units), and the
    window covers one slice only.  The row that each slice shares with its
    neighbour, its first or last one, is found by a partial aggregate and
    copied across the border; the copies are dropped at the end.  Null
    partition keys form one group; ``time`` should not be null.
    """
    order = [time, *tiebreak]
    needed = list(dict.fromkeys([*order, *values]))
    sliced = df.withColumns({"__slice": F.date_trunc(bucket, F.col(time)), "__copy": F.lit(False)})
    pick = F.max_by if before else F.min_by
    edge = sliced.groupBy(partition, "__slice").agg(pick(F.struct(*needed), F.struct(*order)).alias("__edge"))
    across = (F.lead if before else F.lag)("__slice").over(Window.partitionBy(partition).orderBy("__slice"))
    copies = edge.select(partition, across.alias("__slice"), "__edge.*", F.lit(True).alias("__copy"))
    rows = sliced.unionByName(copies.filter(F.col("__slice").isNotNull()), allowMissingColumns=True)
    inside = Window.partitionBy(partition, "__slice").orderBy(*order)
    found = (F.lag if before else F.lead)(F.struct(*values)).over(inside)
    return rows.withColumn(name, found).filter(~F.col("__copy")).select(*df.columns, name)


def last_before(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, tiebreak: str, name: str, bucket: str = "month"
) -> DataFrame:
    """Attach to every row the latest event with the same ``keys`` and an
    earlier ``time``, of equally late ones that with the greatest
    ``tiebreak``, as a struct called ``name``; null where there is none.

    Time is cut into ``bucket`` slices (``date_trunc`` units), so a hot key is
    not sorted in one task.  What was the latest event when a slice began comes
    from the last events of all slices and is copied into it.  Null keys match
    nothing.
    """
    others = [c for c in events.columns if c not in (*keys, time, tiebreak)]
    known = events.dropna(subset=list(keys)).select(*keys, time, F.struct(time, tiebreak, *others).alias(name), F.lit(2).alias("__kind"))
    both = rows.withColumn("__kind", F.lit(1)).unionByName(known, allowMissingColumns=True)
    both = both.withColumn("__slice", F.date_trunc(bucket, F.col(time)))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = both.groupBy(*keys, "__slice").agg(F.max(name).alias("__latest"))
    carried = slices.withColumn(name, F.last("__latest", ignorenulls=True).over(before)).filter(F.col(name).isNotNull())
    both = both.unionByName(carried.drop("__latest").withColumn("__kind", F.lit(0)), allowMissingColumns=True)
    # In a slice: what it began with, then by time, rows before the events of their own moment.
    order = [F.col("__kind") > 0, F.col(time), F.col("__kind"), F.col(name)]
    until = Window.partitionBy(*keys, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(name, F.last(name, ignorenulls=True).over(until))
    return found.filter(F.col("__kind") == 1).select(*rows.columns, name)
