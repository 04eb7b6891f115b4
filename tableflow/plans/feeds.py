"""Landed employee feeds held as line tables: parsing, quarantine and the
comparison of the feed with the HR staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import catalog, workspace
from tableflow.plans import hr
from tableflow.sources.files import EMPLOYEE_SCHEMA
from pyspark.sql.types import _parse_datatype_string

from tableflow.sinks.fan_out import fan_out
from tableflow.sources.lines import parse_json_lines, split_json_lines


def parsed_feed(lines: DataFrame) -> DataFrame:
    """The employee records of a JSON line table (blank lines skipped)."""
    return parse_json_lines(lines, EMPLOYEE_SCHEMA)


def employee_feed_quarantine(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Write the accepted employee records and the quarantine of malformed
    or mistyped lines; returns the quarantine.

    Each line is parsed once; the classified rows are kept (memory, spilling
    to disk) while both tables are written, then released.
    """
    lines = catalog.table(spark, warehouse, "employee_json_lines")
    root = out or workspace.run_folder(spark, "employee_feed")
    names = [f.name for f in _parse_datatype_string(EMPLOYEE_SCHEMA).fields]
    split = split_json_lines(lines, EMPLOYEE_SCHEMA, keep=["line_id", "file_name", "line_no"])
    fan_out(
        split,
        [
            lambda df: df.filter(F.col("reason").isNull()).select(*names).write.parquet(f"{root}/accepted"),
            lambda df: df.filter(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "reason")
            .write.parquet(f"{root}/quarantine"),
        ],
    )
    return spark.read.parquet(f"{root}/quarantine")


def _pair(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    staff = catalog.table(spark, warehouse, "staff")
    feed = parsed_feed(catalog.table(spark, warehouse, "employee_json_lines"))
    return staff, feed


def staff_feed_union(spark: SparkSession, warehouse: str) -> DataFrame:
    """Staff (emp_id, first_name) rows followed by the parsed feed's, duplicates kept."""
    return hr.staff_feed_union(*_pair(spark, warehouse))


def feed_staff_common(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct (emp_id, first_name) pairs found in both the staff table and the feed."""
    return hr.feed_staff_common(*_pair(spark, warehouse))


def staff_not_in_feed_distinct(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct staff (emp_id, first_name) pairs the feed does not contain."""
    return hr.staff_not_in_feed(*_pair(spark, warehouse))


def feed_not_in_staff_all(spark: SparkSession, warehouse: str) -> DataFrame:
    """Feed rows whose (id, first_name) is not in the staff table, repeats kept."""
    return hr.feed_not_in_staff(*_pair(spark, warehouse))
