"""Keyed tables that keep every load in a folder of its own.

An upsert only appends: each load writes the new versions of its rows to
``path/load=<number>``, and reading takes the latest version of each key (whole rows
are compared only for keys that were stored more than once).  So loads may
come in any order, and one that is repeated after a failure changes nothing.
A load counts once Spark has marked its folder as complete, which is also the
record of what has been loaded.

The table grows by what is loaded.  To start afresh, write ``current_rows`` to a
new path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableflow.operators.rows import latest_where_repeated


def loads(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all complete loads, ascending."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/load=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found or ())


def write_load(rows: DataFrame, path: str, load: int | None = None) -> int:
    """Append ``rows`` as load number ``load`` (default: the next one)."""
    if load is None:
        load = max(loads(rows.sparkSession, path), default=0) + 1
    rows.write.mode("append").parquet(f"{path.rstrip('/')}/load={load}")
    return load


def read_loads(spark: SparkSession, path: str, *numbers: int) -> DataFrame:
    """The rows of the given loads (default: all complete ones) as they were
    written, with their ``load``."""
    chosen = numbers or loads(spark, path)
    if not chosen:
        raise FileNotFoundError(f"no complete load in {path}")
    root = path.rstrip("/")
    return spark.read.option("basePath", root).parquet(*[f"{root}/load={n}" for n in chosen])


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], *version: str) -> DataFrame:
    """One row for each key: the greatest ``version``, of equals the one that
    was loaded last."""
    return latest_where_repeated(read_loads(spark, path), keys, *version, "load").drop("load")
