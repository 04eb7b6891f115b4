"""File readers: CSV, JSON Lines, Parquet.

Landing folders are read recursively (subfolders such as dates or source
files are included, and their names are not turned into columns).

CSV follows RFC 4180 (fields with commas or quotes are quoted, inner quotes
doubled; an empty field is null) and keeps spaces exactly.  JSON Lines are
read either under a declared schema - extra fields ignored, a missing or
mistyped field null, a malformed line a row of nulls, blank lines skipped -
or with the schema inferred from every line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableflow.sources.lines import parse_json_lines

CSV_RFC4180 = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
}

EMPLOYEE_SCHEMA = (
    "id int, first_name string, last_name string, age int, email string, position string, salary int"
)
"""The seven declared fields of an employee record."""


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header line.

    Without ``infer_types`` every column is a string named by the header (no
    extra pass over the data).  With it Spark samples all rows to pick types;
    one bad value turns a column back into strings.
    """
    opts = dict(CSV_RFC4180)
    opts["inferSchema"] = "true" if infer_types else "false"
    opts.update(options or {})
    return spark.read.options(**opts).csv(path)


def cast_trimmed(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named string columns to ``types`` after trimming spaces.

    Text that does not parse (``unknown``, ``12.5`` for an integer) becomes
    null instead of failing the job.
    """
    return df.withColumns({c: F.trim(F.col(c)).try_cast(t) for c, t in types.items()})


def read_csv_typed(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV as text, then type the named columns (trimmed, null if bad)."""
    return cast_trimmed(read_csv(spark, path, options=options), types)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read JSON Lines files.

    With ``schema`` the lines are parsed as strictly as ``parse_json_lines``
    does, and no inference pass runs; without it the schema is inferred from
    every line (columns sorted by name, integers as ``bigint``).
    """
    reader = spark.read.option("recursiveFileLookup", "true").options(**dict(options or {}))
    if schema is None:
        return reader.option("samplingRatio", "1.0").json(path)
    return parse_json_lines(reader.text(path), schema, "value")


def read_parquet(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read Parquet files."""
    return spark.read.options(**dict(options or {})).parquet(path)
