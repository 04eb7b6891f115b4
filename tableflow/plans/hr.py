"""HR jobs: landed employee files, the staff database table and departments.

Landed files come as JSON Lines (one employee object per line) and as CSV
files with a header line.  The staff and department tables live in a
relational database reached over JDBC.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import catalog
from tableflow.functions import mapping
from tableflow.functions.scalar import concat_strings, lower_case, upper_case, widened_product
from tableflow.operators import aggregates, columns, joins, sets
from tableflow.operators.rows import filter_rows, first_row
from tableflow.sinks.fan_out import fan_out
from tableflow.sinks.files import read_csv_folder, read_json_folder, write_csv, write_json, write_parquet
from tableflow.sinks.jdbc import write_jdbc
from tableflow.sources.files import EMPLOYEE_SCHEMA, read_csv, read_csv_typed, read_json_lines
from tableflow.sources.jdbc import read_jdbc, read_jdbc_split
from tableflow.sources.remote import remote_options

STAFF_CSV_TYPES = {"id": "bigint", "Age": "int", "salary": "bigint"}
"""Integer columns of the landed staff CSV files, typed after trimming."""

MANAGER_POSITION = "Project Manager"


# --------------------------------------------------------------------------
# Landed employee JSON
# --------------------------------------------------------------------------
def read_employee_json(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Parse landed employee JSON Lines under the seven declared fields."""
    return read_json_lines(spark, path, EMPLOYEE_SCHEMA, options)


def remote_landing_import(
    spark: SparkSession,
    json_landing: str,
    csv_landing: str,
    out: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    endpoint: str | None = None,
    path_style_access: bool | None = None,
) -> DataFrame:
    """Read landed employee JSON and staff CSV from locations chosen by URI
    scheme (``s3a://``, ``hdfs://`` or local), write employees over 30 and
    the typed CSV staff under ``out`` (same choice of scheme), and return the
    employees read back.  Credentials and endpoint apply to ``s3a://``
    locations only and travel as per-call options.
    """
    creds = dict(access_key=access_key, secret_key=secret_key, endpoint=endpoint, path_style_access=path_style_access)
    json_opts = remote_options(json_landing, **creds)
    csv_opts = remote_options(csv_landing, **creds)
    out_opts = remote_options(out, **creds)
    employees = older_than(read_employee_json(spark, json_landing, json_opts))
    staff = read_csv_typed(spark, csv_landing, STAFF_CSV_TYPES, csv_opts)
    write_parquet(employees, f"{out.rstrip('/')}/employees", mode="overwrite", options=out_opts)
    write_parquet(staff, f"{out.rstrip('/')}/staff", mode="overwrite", options=out_opts)
    return spark.read.options(**out_opts).parquet(f"{out.rstrip('/')}/employees")


def older_than(df: DataFrame, age: int = 30, column: str = "age") -> DataFrame:
    """Rows whose age is strictly greater than ``age``; null age is dropped."""
    return filter_rows(df, F.col(column) > F.lit(age))


def employee_json_import(
    spark: SparkSession,
    landing: str,
    url: str,
    table: str = "employees",
    properties: Mapping[str, str] | None = None,
    condition: str = "age > 30",
) -> DataFrame:
    """Load landed employee JSON, keep employees that meet ``condition`` (SQL
    over the declared fields) and replace the database table; returns the table
    as read back from the database, in parallel."""
    rows = filter_rows(read_employee_json(spark, landing), condition)
    write_jdbc(rows, url, table, mode="overwrite", properties=properties)
    return read_jdbc_split(spark, url, table, "id", properties)


def manager_csv_export(
    spark: SparkSession,
    url: str,
    out: str,
    table: str = "staff",
    key: str = "emp_id",
    condition: str = f"position = '{MANAGER_POSITION}'",
    properties: Mapping[str, str] | None = None,
    push_down_predicate: bool = True,
    schema: str | None = None,
) -> DataFrame:
    """Read a staff table from the database, keep rows that meet ``condition``
    (SQL over its columns; by default the exact position ``Project Manager``)
    and overwrite a headerless CSV folder.

    The table is read in parallel ranges of ``key``, which are found from the
    table.  With ``push_down_predicate`` the condition runs in the database
    where it can (whose collation then decides string equality).  Returns the
    CSV folder read back under ``schema`` (the table's own schema by default).
    """
    staff = read_jdbc_split(spark, url, table, key, properties, push_down_predicate=push_down_predicate)
    managers = filter_rows(staff, condition)
    write_csv(managers, out, mode="overwrite", header=False)
    return read_csv_folder(spark, out, schema or managers.schema)


def employee_transfer_chain(
    spark: SparkSession,
    landing: str,
    url: str,
    out: str,
    table: str = "employees",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The JSON import followed by the manager export of the table it wrote."""
    employee_json_import(spark, landing, url, table, properties)
    return manager_csv_export(
        spark, url, out, table, "id", properties=properties, push_down_predicate=False, schema=EMPLOYEE_SCHEMA
    )


# --------------------------------------------------------------------------
# Landed staff CSV
# --------------------------------------------------------------------------
def staff_csv_text_scan(spark: SparkSession, landing: str) -> DataFrame:
    """Every column as text, named by the header; spaces kept."""
    return read_csv(spark, landing)


def staff_csv_typed_scan(spark: SparkSession, landing: str) -> DataFrame:
    """id, Age and salary trimmed and typed (null if not an integer); the
    other columns exact text."""
    return read_csv_typed(spark, landing, STAFF_CSV_TYPES)


def young_staff_fan_out(
    spark: SparkSession,
    landing: str,
    json_out: str,
    url: str,
    table: str = "employee",
    condition: str = "Age < 22",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep landed CSV staff that meet ``condition`` (SQL over the files'
    columns) and write them to a JSON folder and a database table, computing the rows once.

    Returns the JSON folder read back.
    """
    young = filter_rows(staff_csv_typed_scan(spark, landing), condition)
    fan_out(
        young,
        [
            lambda df: write_json(df, json_out, mode="overwrite"),
            lambda df: write_jdbc(df, url, table, mode="overwrite", properties=properties),
        ],
    )
    return read_json_folder(spark, json_out, young.schema)


# --------------------------------------------------------------------------
# Department rosters
# --------------------------------------------------------------------------
def department_roster(departments: DataFrame, staff: DataFrame, list_name: str = "employee_name") -> DataFrame:
    """One row per department with at least one employee: id, name and the
    list of its staff's non-null first names (duplicates kept).

    Staff are reduced to one list per department id before the join, so the
    join matches one row per department and the department table - small or
    not - is never joined against every employee row.  Departments sharing a
    name stay separate; unknown department ids drop out in the join.
    """
    names = aggregates.collect_by_group(
        staff.filter(F.col("dept_id").isNotNull()), ["dept_id"], "first_name", list_name
    )
    d = departments.select(F.col("dept_id").alias("id"), F.col("dept_name").alias("name"))
    return d.join(names, d["id"] == names["dept_id"]).select("id", "name", list_name)


def department_roster_windowed(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """The roster with the list named ``employee_names``.

    Attaching the list to every employee row with a window and then removing
    duplicate rows gives the same rows, but carries each department's whole
    list once per employee - quadratic in the department size - so the list
    is built once per department instead.
    """
    return department_roster(departments, staff, "employee_names")


def department_roster_chunks(departments: DataFrame, staff: DataFrame, size: int = 10_000) -> DataFrame:
    """The roster in lists of at most ``size`` first names: one row per
    department and ``chunk``, for departments that no row can hold."""
    named = staff.filter(F.col("dept_id").isNotNull() & F.col("first_name").isNotNull())
    lists = aggregates.collect_in_chunks(named.select("dept_id", "first_name"), "dept_id", "first_name", "employee_names", size)
    d = departments.select("dept_id", F.col("dept_name").alias("name"))
    return d.join(lists, "dept_id").select(F.col("dept_id").alias("id"), "name", "chunk", "employee_names")


def roster_job(
    spark: SparkSession,
    url: str,
    out: str,
    windowed: bool = False,
    departments_table: str = "departments",
    staff_table: str = "staff",
    properties: Mapping[str, str] | None = None,
    staff_key: str = "emp_id",
) -> DataFrame:
    """Read both tables from the database, write one JSON document per
    department (the list field named ``employee name`` in the grouped form)
    and return the rows.  The staff table is read in parallel ranges of
    ``staff_key``."""
    d = read_jdbc(spark, url, departments_table, properties=properties)
    s = read_jdbc_split(spark, url, staff_table, staff_key, properties)
    if windowed:
        rows = department_roster_windowed(d, s)
        write_json(rows, out, mode="overwrite")
        return read_json_folder(spark, out, rows.schema)
    rows = department_roster(d, s)
    write_json(rows.withColumnRenamed("employee_name", "employee name"), out, mode="overwrite")
    doc_schema = "id bigint, name string, `employee name` array<string>"
    return read_json_folder(spark, out, doc_schema).withColumnRenamed("employee name", "employee_name")


# --------------------------------------------------------------------------
# Staff table operations
# --------------------------------------------------------------------------
def staff_from_database(
    spark: SparkSession,
    url: str,
    table: str = "staff",
    lower_bound: int = 0,
    upper_bound: int = 1,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The whole staff table, read in ``num_partitions`` parallel emp_id ranges."""
    return read_jdbc(
        spark,
        url,
        table,
        properties=properties,
        partition_column="emp_id",
        lower_bound=lower_bound,
        upper_bound=upper_bound,
        num_partitions=num_partitions,
    )


def with_source_tag(staff: DataFrame, label: str = "hr_db") -> DataFrame:
    """Staff rows with a constant ``source`` column for lineage."""
    return columns.add_constant(staff, "source", label)


PERSONAL_COLUMNS = ("email", "salary", "phone")
"""Columns removed before staff rows are shared (absent ones are skipped)."""


def drop_personal(staff: DataFrame, names: Sequence[str] = PERSONAL_COLUMNS) -> DataFrame:
    """Staff rows without the named personal columns (absent names are skipped)."""
    return columns.drop_columns(staff, names)


def staff_department_full_outer(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff matched to departments on dept_id, unmatched rows of both kept.

    A department holding a large share of the staff is spread over several
    tasks.
    """
    s = staff.select("emp_id", "first_name", "dept_id")
    d = departments.select("dept_id", "dept_name")
    return joins.full_outer(s, d, "dept_id").select("dept_id", "emp_id", "first_name", "dept_name")


def duplicate_emails(staff: DataFrame) -> DataFrame:
    """Each employee whose exact (case-sensitive) email another employee also
    uses: email, emp_id and ``holders``, the number of staff with that email.

    The holders per email are a partial aggregate joined back through the
    salted ``skew_join`` (an address shared by many staff is spread over
    several tasks), so the output is linear in the staff table however many
    people share one address; listing every pair would be quadratic.
    """
    counts = (
        staff.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("holders"))
        .filter(F.col("holders") >= 2)
    )
    return joins.skew_join(staff.select("email", "emp_id"), counts, "email", "inner").select("email", "emp_id", "holders")


def name_case(staff: DataFrame) -> DataFrame:
    """emp_id with the first name upper-cased and the last name lower-cased."""
    return staff.select("emp_id", upper_case("first_name").alias("first_upper"), lower_case("last_name").alias("last_lower"))


def full_name(staff: DataFrame) -> DataFrame:
    """emp_id with first and last name joined without a separator (null if either is)."""
    return staff.select("emp_id", concat_strings("first_name", "last_name").alias("full_name"))


def default_salary_mapping() -> dict[str, Column]:
    """emp_id, salary doubled in bigint, position upper-cased."""
    return {
        "emp_id": F.col("emp_id"),
        "salary2": widened_product("salary", 2),
        "position_upper": upper_case("position"),
    }


def salary_map(staff: DataFrame, fn: Mapping[str, Column] | Callable | None = None, schema: str | None = None) -> DataFrame:
    """One row per staff row through ``fn`` (default: doubled salary, upper-cased position)."""
    return mapping.map_rows(staff, fn or default_salary_mapping(), schema)


def default_name_variants() -> list[dict[str, Column]]:
    """The name as written and a lower-cased copy."""
    return [
        {"emp_id": F.col("emp_id"), "variant": F.lit("as_is"), "name": F.col("first_name")},
        {"emp_id": F.col("emp_id"), "variant": F.lit("lower"), "name": lower_case("first_name")},
    ]


def name_variants(staff: DataFrame, fn=None, schema: str | None = None) -> DataFrame:
    """Two rows per employee by default: the first name as written and lower-cased."""
    return mapping.flat_map_rows(staff, fn or default_name_variants(), schema)


def company_email(domain: str = "@corp.example") -> Column:
    """Email ends with ``domain``, ignoring case."""
    return F.lower(F.col("email")).endswith(domain.lower())


def custom_filter(staff: DataFrame, predicate=None) -> DataFrame:
    """Staff rows passing ``predicate`` (default: a company email address)."""
    return mapping.filter_rows(staff, predicate if predicate is not None else company_email())


def first_staff(staff: DataFrame) -> DataFrame:
    """The staff row with the smallest emp_id; no row for an empty table."""
    return first_row(staff, F.col("emp_id").asc())


def salary_summary(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Headcount and salary figures per department, empty departments included."""
    per = staff.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("salary_avg"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
    )
    d = departments.select("dept_id", "dept_name")
    return d.join(per, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        F.coalesce(F.col("headcount"), F.lit(0).cast("bigint")).alias("headcount"),
        "salary_avg",
        "salary_min",
        "salary_max",
    )


MAIN_POSITIONS = ("Project Manager", "Engineer", "Analyst")
"""Positions with their own headcount column, compared exactly."""


def position_headcount(staff: DataFrame) -> DataFrame:
    """Headcount per department in one column per main position, plus ``other``."""
    return aggregates.pivot_count(
        staff, "dept_id", "position", MAIN_POSITIONS, ["project_manager", "engineer", "analyst"], other="other"
    )


def surnames_by_department(staff: DataFrame) -> DataFrame:
    """Per dept_id, the non-null last names joined in emp_id order."""
    return aggregates.concat_by_key(staff, "dept_id", "last_name", "emp_id", "names")


# --------------------------------------------------------------------------
# HR table against the parsed JSON feed
# --------------------------------------------------------------------------
def staff_pairs(staff: DataFrame) -> DataFrame:
    """(emp_id, first_name) of the staff table."""
    return staff.select("emp_id", "first_name")


def feed_pairs(feed: DataFrame) -> DataFrame:
    """(id, first_name) of the parsed feed, id widened to bigint."""
    return feed.select(F.col("id").cast("bigint").alias("id"), "first_name")


def staff_feed_union(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Staff pairs followed by feed pairs, duplicates kept."""
    return sets.union_all(staff_pairs(staff), feed_pairs(feed))


def feed_staff_common(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct pairs present on both sides (null equals null)."""
    return sets.intersect_distinct(staff_pairs(staff), feed_pairs(feed))


def staff_not_in_feed(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct staff pairs absent from the feed."""
    return sets.except_distinct(staff_pairs(staff), feed_pairs(feed))


def feed_not_in_staff(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed pairs absent from the staff table, repeats kept."""
    return sets.subtract_rows(feed_pairs(feed), staff_pairs(staff)).toDF("emp_id", "first_name")


# --------------------------------------------------------------------------
# Runners over a warehouse folder
# --------------------------------------------------------------------------
def _staff(spark: SparkSession, warehouse: str) -> DataFrame:
    return catalog.table(spark, warehouse, "staff")


def _departments(spark: SparkSession, warehouse: str) -> DataFrame:
    return catalog.table(spark, warehouse, "departments")


def staff_with_source_tag(spark: SparkSession, warehouse: str, label: str = "hr_db") -> DataFrame:
    """Every staff row tagged with a source label (default ``hr_db``)."""
    return with_source_tag(_staff(spark, warehouse), label)


def staff_drop_personal(spark: SparkSession, warehouse: str) -> DataFrame:
    """Staff without email and salary (and phone, if present)."""
    return drop_personal(_staff(spark, warehouse))


def staff_department_full_outer_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Staff and departments matched on dept_id, unmatched rows of both kept."""
    return staff_department_full_outer(_staff(spark, warehouse), _departments(spark, warehouse))


def duplicate_email_staff(spark: SparkSession, warehouse: str) -> DataFrame:
    """Employees whose email another employee also uses, with the holder count."""
    return duplicate_emails(_staff(spark, warehouse))


def staff_name_case(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upper-cased first names and lower-cased last names of all staff."""
    return name_case(_staff(spark, warehouse))


def staff_full_name(spark: SparkSession, warehouse: str) -> DataFrame:
    """First and last name of every employee joined without a separator."""
    return full_name(_staff(spark, warehouse))


def staff_salary_map(spark: SparkSession, warehouse: str) -> DataFrame:
    """Doubled salary (bigint) and upper-cased position per employee."""
    return salary_map(_staff(spark, warehouse))


def staff_name_variants(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each employee's first name as written and lower-cased, one row each."""
    return name_variants(_staff(spark, warehouse))


def staff_custom_filter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Staff with a company email address (case-insensitive domain match)."""
    return custom_filter(_staff(spark, warehouse))


def first_staff_row(spark: SparkSession, warehouse: str) -> DataFrame:
    """The employee with the smallest emp_id."""
    return first_staff(_staff(spark, warehouse))


def department_salary_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Headcount and salary average, minimum and maximum per department."""
    return salary_summary(_departments(spark, warehouse), _staff(spark, warehouse))


def department_position_headcount(spark: SparkSession, warehouse: str) -> DataFrame:
    """Headcount per department and main position."""
    return position_headcount(_staff(spark, warehouse))


def department_surnames_concat(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per department, its staff's last names joined in emp_id order."""
    return surnames_by_department(_staff(spark, warehouse))


def department_roster_chunks_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """First names per department in lists of bounded length."""
    return department_roster_chunks(_departments(spark, warehouse), _staff(spark, warehouse))


def departments_reduce(spark: SparkSession, warehouse: str) -> DataFrame:
    """All departments combined: the sum of ids and the names in id order."""
    return aggregates.reduce_rows(_departments(spark, warehouse), "dept_id", "dept_name", "dept_id")


def departments_fold_by_location(spark: SparkSession, warehouse: str, location: str | None = "Brightwater") -> DataFrame:
    """The departments of one location folded from the zero (0, '')."""
    d = _departments(spark, warehouse).filter(F.col("location") == F.lit(location))
    return aggregates.fold_rows(d, "dept_id", "dept_name", "dept_id")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views of their own names)
# --------------------------------------------------------------------------
STAFF_WITH_SOURCE_SQL = "SELECT *, 'hr_db' AS source FROM staff"

STAFF_WITHOUT_PERSONAL_SQL = "SELECT emp_id, first_name, last_name, age, position, dept_id, updated_at FROM staff"

STAFF_DEPARTMENT_FULL_OUTER_SQL = """
SELECT coalesce(s.dept_id, d.dept_id) AS dept_id, s.emp_id, s.first_name, d.dept_name
FROM staff s FULL OUTER JOIN departments d ON s.dept_id = d.dept_id
"""

STAFF_FULL_NAME_SQL = "SELECT emp_id, first_name || last_name AS full_name FROM staff"

STAFF_SALARY_MAP_SQL = "SELECT emp_id, CAST(salary AS BIGINT) * 2 AS salary2, upper(position) AS position_upper FROM staff"

STAFF_NAME_VARIANTS_SQL = """
SELECT emp_id, 'as_is' AS variant, first_name AS name FROM staff
UNION ALL SELECT emp_id, 'lower' AS variant, lower(first_name) AS name FROM staff
"""

COMPANY_EMAIL_STAFF_SQL = "SELECT * FROM staff WHERE suffix(lower(email), '@corp.example')"

FIRST_STAFF_ROW_SQL = "SELECT * FROM staff ORDER BY emp_id LIMIT 1"

DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT d.dept_id, d.dept_name, CAST(count(s.emp_id) AS BIGINT) AS headcount, avg(s.salary) AS salary_avg,
       min(s.salary) AS salary_min, max(s.salary) AS salary_max
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

DEPARTMENT_POSITION_HEADCOUNT_SQL = """
SELECT dept_id,
  CAST(count(*) FILTER (WHERE position = 'Project Manager') AS BIGINT) AS project_manager,
  CAST(count(*) FILTER (WHERE position = 'Engineer') AS BIGINT) AS engineer,
  CAST(count(*) FILTER (WHERE position = 'Analyst') AS BIGINT) AS analyst,
  CAST(count(*) FILTER (WHERE position IS NULL
       OR position NOT IN ('Project Manager', 'Engineer', 'Analyst')) AS BIGINT) AS other
FROM staff GROUP BY dept_id
"""

DEPARTMENT_SURNAMES_SQL = "SELECT dept_id, string_agg(last_name, '' ORDER BY emp_id) AS names FROM staff GROUP BY dept_id"

DEPARTMENTS_REDUCE_SQL = """
SELECT CAST(sum(dept_id) AS BIGINT) AS id_sum, string_agg(dept_name, '' ORDER BY dept_id) AS names FROM departments
"""

DEPARTMENTS_FOLD_SQL = """
SELECT CAST(0 + coalesce(sum(dept_id), 0) AS BIGINT) AS id_sum,
       '' || coalesce(string_agg(dept_name, '' ORDER BY dept_id), '') AS names
FROM departments WHERE location = 'Brightwater'
"""

PARSED_EMPLOYEE_FEED_SQL = """
WITH l AS (SELECT line FROM employee_json_lines WHERE regexp_matches(line, '[^ \\t\\r\\n]')),
o AS (SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM l)
SELECT
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) IS NOT NULL
       THEN CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
  CASE WHEN json_type(j, '$.first_name') = 'VARCHAR' THEN json_extract_string(j, '$.first_name') END AS first_name,
  CASE WHEN json_type(j, '$.last_name') = 'VARCHAR' THEN json_extract_string(j, '$.last_name') END AS last_name,
  CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) IS NOT NULL
       THEN CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
  CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email,
  CASE WHEN json_type(j, '$.position') = 'VARCHAR' THEN json_extract_string(j, '$.position') END AS position,
  CASE WHEN json_type(j, '$.salary') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(j, '$.salary') AS INTEGER) IS NOT NULL
       THEN CAST(json_extract_string(j, '$.salary') AS INTEGER) END AS salary
FROM o
"""

EMPLOYEES_OVER_30_SQL = f"SELECT * FROM ({PARSED_EMPLOYEE_FEED_SQL}) WHERE age > 30"

MANAGERS_OVER_30_SQL = f"SELECT * FROM ({EMPLOYEES_OVER_30_SQL}) WHERE position = 'Project Manager'"

STAFF_MANAGERS_SQL = "SELECT * FROM staff WHERE position = 'Project Manager'"

ALL_STAFF_SQL = "SELECT * FROM staff"

STAFF_FEED_UNION_SQL = f"""
SELECT emp_id, first_name FROM staff
UNION ALL SELECT CAST(id AS BIGINT), first_name FROM ({PARSED_EMPLOYEE_FEED_SQL})
"""

FEED_STAFF_COMMON_SQL = f"""
SELECT emp_id, first_name FROM staff
INTERSECT SELECT CAST(id AS BIGINT), first_name FROM ({PARSED_EMPLOYEE_FEED_SQL})
"""

STAFF_NOT_IN_FEED_SQL = f"""
SELECT emp_id, first_name FROM staff
EXCEPT SELECT CAST(id AS BIGINT), first_name FROM ({PARSED_EMPLOYEE_FEED_SQL})
"""

FEED_NOT_IN_STAFF_SQL = f"""
SELECT CAST(f.id AS BIGINT) AS emp_id, f.first_name FROM ({PARSED_EMPLOYEE_FEED_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.emp_id IS NOT DISTINCT FROM CAST(f.id AS BIGINT)
                  AND s.first_name IS NOT DISTINCT FROM f.first_name)
"""

DUPLICATE_EMAIL_STAFF_SQL = """
SELECT s.email, s.emp_id, c.holders FROM staff s
JOIN (SELECT email, CAST(count(*) AS BIGINT) AS holders FROM staff WHERE email IS NOT NULL
      GROUP BY email HAVING count(*) >= 2) c ON s.email = c.email
"""
