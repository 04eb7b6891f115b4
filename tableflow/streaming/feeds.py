"""Landed employee JSON files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources.files import EMPLOYEE_SCHEMA
from tableflow.sources.lines import parse_json_lines


def stream_employee_import(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    min_age: int = 30,
    max_files_per_trigger: int = 100,
):
    """Append employees older than ``min_age`` from newly landed JSON files
    to a Parquet table.

    The file source records every file it has handed to a micro-batch in the
    checkpoint and the file sink commits each micro-batch once, so a restart
    neither re-reads committed files nor appends their rows twice.
    """
    lines = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", "true").text(landing)
    )
    rows = parse_json_lines(lines, EMPLOYEE_SCHEMA, "value").filter(F.col("age") > F.lit(min_age))
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )


def employee_feed_stream_import(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Run the employee file stream until the landed files are consumed; returns the imported table."""
    q = stream_employee_import(spark, landing, f"{root}/employees", f"{root}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(EMPLOYEE_SCHEMA).parquet(f"{root}/employees")
