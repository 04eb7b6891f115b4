"""Reading a warehouse folder that holds one Parquet directory per table.

A warehouse folder ``root`` holds ``root/<name>.parquet`` for each table.  The
readers return plain DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the warehouse folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
