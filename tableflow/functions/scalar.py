"""Scalar and array column expressions (all JVM-side, code-generated)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def multiply(a: Column | str, b: Column | str) -> Column:
    """``a * b``; an integer times a double is an unrounded double, null if
    either side is null."""
    return _c(a) * _c(b)


def multiply_as_numbers(a: Column | str, b: Column | str) -> Column:
    """Multiply two text columns as doubles; text that is not a number gives
    null instead of an error."""
    return _c(a).try_cast("double") * _c(b).try_cast("double")


def widened_product(a: Column | str, factor: int) -> Column:
    """``a * factor`` computed in ``bigint``, so an ``int`` column cannot
    overflow."""
    return _c(a).cast("bigint") * F.lit(factor).cast("bigint")


MONEY_SUM_TYPE = "decimal(38,10)"
"""Exact accumulator for sums of money held as doubles."""


def money_sum(x: Column | str) -> Column:
    """Sum of double amounts that does not depend on row order.

    Floating-point addition is not associative, so a plain ``sum`` of doubles
    can change in its last digits with the partitioning.  Each amount is
    converted to a 10-decimal exact value, summed exactly, and the total is
    converted back to a double once.  Null amounts are skipped; all-null
    gives null.
    """
    return F.sum(_c(x).cast(MONEY_SUM_TYPE)).cast("double")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))


def upper_case(x: Column | str) -> Column:
    """Upper case by full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(_c(x))


def lower_case(x: Column | str) -> Column:
    """Lower case by full Unicode case mapping."""
    return F.lower(_c(x))


def concat_strings(*parts: Column | str) -> Column:
    """Join strings with no separator; null if any part is null."""
    return F.concat(*[_c(p) for p in parts])


def clean_text(x: Column | str) -> Column:
    """Trim spaces and lower-case; null stays null."""
    return F.lower(F.trim(_c(x)))


def explode_array(df: DataFrame, array: str, name: str) -> DataFrame:
    """One row per element of ``array``, keeping the array column.

    A null or empty array gives no row; a null element gives a row with a
    null ``name``; repeated elements give repeated rows.
    """
    return df.withColumn(name, F.explode(F.col(array)))
