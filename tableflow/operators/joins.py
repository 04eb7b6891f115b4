"""Joins.

Equi-joins are left to Catalyst: with adaptive execution it chooses a
broadcast hash join only when runtime statistics show a side under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise a sort-merge join,
whose skewed partitions (a hot key) adaptive execution splits.  No join here
forces a broadcast of a table that grows with the data; the grid join
broadcasts only a side whose row count it has checked first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.functions import hashing


def _clash_suffix(left: DataFrame, right: DataFrame, keep: Sequence[str], suffix: str) -> DataFrame:
    """Rename right columns whose names clash with left ones (except ``keep``)."""
    clashes = {c: c + suffix for c in right.columns if c in left.columns and c not in keep}
    return right.withColumnsRenamed(clashes) if clashes else right


def join_on(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    suffix: str = "_right",
) -> DataFrame:
    """Equi-join on ``left_key = right_key``, keeping both key columns.

    Right-hand columns whose names clash with left ones get ``suffix`` so the
    result can be written to any sink.  Null keys never match.
    """
    r = _clash_suffix(left, right, [], suffix)
    rk = right_key + suffix if right_key in left.columns else right_key
    return left.join(r, left[left_key] == r[rk], how)


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Equi-join on shared column names; one key column per name, placed first.

    For ``how="full"`` the key is the non-null side's value.  Null keys never
    match.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return left.join(right, keys, how)


def join_full_outer(left: DataFrame, right: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Full outer join on shared names; unmatched rows of either side are kept."""
    return join_using(left, right, keys, "full")


def join_self(df: DataFrame, key: str, left_alias: str = "a", right_alias: str = "b") -> DataFrame:
    """Join a table to itself on ``key``; columns are qualified by the aliases."""
    a, b = df.alias(left_alias), df.alias(right_alias)
    return a.join(b, F.col(f"{left_alias}.{key}") == F.col(f"{right_alias}.{key}"))


def pair_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Key/value pair join: keys compare as values, so null matches null.

    ``left`` and ``right`` are (key, values...) tables.  The output has one
    key column followed by the left and the right value columns; for outer
    joins the key is taken from whichever side has it.  The inner form runs
    non-null keys through the salted ``skew_join``; outer forms use the
    null-safe equality, which Spark still plans as a hash or sort-merge
    join.
    """
    if how == "inner":
        return _pair_inner(left, right, key)
    lk, rk = "__tableflow_lk", "__tableflow_rk"
    l2 = left.withColumnRenamed(key, lk)
    r2 = _clash_suffix(l2, right.withColumnRenamed(key, rk), [], "_right")
    joined = l2.join(r2, l2[lk].eqNullSafe(r2[rk]), how)
    values = [c for c in l2.columns if c != lk] + [c for c in r2.columns if c != rk]
    return joined.select(F.coalesce(F.col(lk), F.col(rk)).alias(key), *values)


def _pair_inner(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner pair join: non-null keys through the salted ``skew_join``, null
    keys matched with each other separately (usually few or none)."""
    r = _clash_suffix(left, right, [key], "_right")
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in r.columns if c != key]
    keyed = skew_join(left.filter(F.col(key).isNotNull()), r, key, "inner")
    ln = left.filter(F.col(key).isNull()).alias("__ln")
    rn = r.filter(F.col(key).isNull()).alias("__rn")
    nulls = ln.join(rn, F.col(f"__ln.{key}").eqNullSafe(F.col(f"__rn.{key}"))).select(
        F.col(f"__ln.{key}").alias(key), *[F.col(f"__ln.`{c}`") for c in lcols], *[F.col(f"__rn.`{c}`") for c in rcols]
    )
    return keyed.unionByName(nulls)


def join_left_outer(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every left row; right values are null where no right row matches."""
    return pair_join(left, right, key, "left")


def join_right_outer(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every right row; left values are null where no left row matches."""
    return pair_join(left, right, key, "right")


def grid(left: DataFrame, bounded: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Pair every ``left`` row with every row of a small, bounded table.

    The output has ``|left| x |bounded|`` rows, so it is only linear in the
    data when ``bounded`` has a fixed size (a dimension such as a department
    list).  Its row count is checked first; above ``max_rows`` this raises
    instead of producing a quadratic result.  The checked side is broadcast,
    so ``left`` is never shuffled.
    """
    n = bounded.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"grid side has more than {max_rows} rows; refusing a cartesian product")
    return left.crossJoin(F.broadcast(bounded))


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key found on either side, with both sides' value lists.

    Null keys form one group, null values are kept as list elements and a
    side without the key gives an empty list.  Each side is first reduced to
    one row per key (partial aggregation runs on the map side), so the full
    outer join that follows matches at most one row per key on each side and
    cannot be skewed by a hot key.
    """
    from tableflow.operators.aggregates import group_by_key

    lg = group_by_key(left, key, left_value, left_name)
    rg = group_by_key(right, key, right_value, right_name)
    empty_l = F.array().cast(lg.schema[left_name].dataType)
    empty_r = F.array().cast(rg.schema[right_name].dataType)
    joined = pair_join(lg, rg, key, "full")
    return joined.select(
        key,
        F.coalesce(F.col(left_name), empty_l).alias(left_name),
        F.coalesce(F.col(right_name), empty_r).alias(right_name),
    )


def _unmatched(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The rows of ``right`` whose key never occurs in ``left``, with nulls for
    the other columns of ``left``.  The keys are reduced to one each in every
    task before they are shuffled."""
    lcols = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    keys = left.select(key).filter(F.col(key).isNotNull()).distinct()
    return right.join(keys, key, "left_anti").select(key, *lcols, *rcols)


def preserve_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Right outer join on ``key`` that stays splittable when a key is hot on
    the left.

    Spark can split a skewed partition only on a side whose unmatched rows need
    not be emitted, so a right outer join cannot split a hot key of its left
    side.  These are the same rows as a salted inner join plus the right rows
    whose key never occurs on the left.  Columns: the key, the left's other
    columns, then the right's.  Null keys never match.
    """
    return skew_join(left, right, key, "inner").unionByName(_unmatched(left, right, key))


def full_outer(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key`` that stays splittable when a key is hot on
    the left: a salted left join plus the right rows without a match.

    Columns: the key (either side's value), the left's other columns, then the
    right's.
    """
    return skew_join(left, right, key, "left").unionByName(_unmatched(left, right, key))


ROWS_PER_SALT = 2_000_000
"""Rows of one key that a join leaves together in one task."""

MAX_HOT_KEYS = 1_000_000
"""Bound of the broadcast list of hot keys, some 30 MB.  It only counts for
tables of over ``MAX_HOT_KEYS * ROWS_PER_SALT`` rows, whose tasks are larger."""

NULL_KEY_SALTS = 1024
"""Spread of left-join rows with a null key (they never match, so any
spread is correct)."""


def hot_keys(df: DataFrame, key: str, rows_per_salt: int | None = None) -> DataFrame:
    """Non-null values of ``key`` with more than ``rows_per_salt`` rows, and in
    ``__salts`` over how many tasks their rows should be spread.

    The counts are a partial aggregation over the key column only, shuffled
    once for both the total and the hot keys.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    most = F.greatest(F.lit(rows_per_salt or ROWS_PER_SALT), F.ceil(total / F.lit(MAX_HOT_KEYS)))
    hot = counts.filter(F.col("count") > most)
    return hot.select(key, F.ceil(F.col("count") / most).cast("int").alias("__salts"))


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
    hot_source: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join a large table to a dimension on ``key`` (inner or left),
    safe against hot keys on the large side.

    A key with more than ``rows_per_salt`` rows (default ``ROWS_PER_SALT``) is
    salted: each of its fact rows gets a salt from a hash of its values
    (deterministic, so a retried task reproduces it) in ``[0, n)``, where ``n``
    gives each salt about ``rows_per_salt`` rows, and that key's dimension rows
    are repeated once per salt.  The join then runs on (key, salt) in one pass
    over the fact, and a hot key is spread over ``n`` tasks while only its own
    few dimension rows are copied.  Rows of a left join with a null key cannot
    match and are spread the same way instead of piling into one task.  The
    plan is the same whatever the size of the tables.

    ``condition`` restricts the matches further, for example to the version
    that was valid at the time; it may name the other columns of both sides.
    The hot keys are found by counting ``hot_source[key]`` (default ``fact``);
    pass the raw table when ``fact`` is expensive to recompute.  Which keys
    count as hot never changes the result, only the work split.  Output
    columns: the key, the other fact columns, the other dimension columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    fcols = [c for c in fact.columns if c != key]
    dcols = [c for c in dim.columns if c != key]
    source = fact if hot_source is None else hot_source
    hot = F.broadcast(hot_keys(source.select(key), key, rows_per_salt))
    n = F.col("__salts")
    row_hash = hashing.row_hash(fact)
    salt = (
        F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SALTS)))
        .when(n.isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, n))
        .cast("int")
    )
    f = fact.join(hot, key, "left").select(key, *fcols, salt.alias("__salt"))
    salts = F.when(n.isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), n - 1))
    d = dim.filter(F.col(key).isNotNull()).join(hot, key, "left").select(
        F.col(key).alias("__key"), *dcols, F.explode(salts).alias("__dim_salt")
    )
    on = (F.col(key) == F.col("__key")) & (F.col("__salt") == F.col("__dim_salt"))
    return f.join(d, on if condition is None else on & condition, how).select(key, *fcols, *dcols)
