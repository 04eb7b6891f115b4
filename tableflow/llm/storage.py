"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableflow.workspace import run_folder


#: Names of the folders that this process has written; each is unique.
_written: set[str] = set()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the session's shared
    folder and read it back.

    Later steps then start from files that survive lost executors, and work
    that several steps need is done once.  The folder belongs to the
    checkpoint directory and is cleared with it.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    _written.add(folder.rpartition("/")[2])
    return spark.read.schema(df.schema).parquet(folder)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` has returned to this
    process.  Nothing that is still to be computed may read them."""
    for table in tables:
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            if folder.rpartition("/")[2] in _written:
                path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
                _written.remove(folder.rpartition("/")[2])
