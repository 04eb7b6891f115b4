"""Product export jobs: Parquet export, tag lists, price lists, pivots and
the key/value pairings of products with their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import catalog, workspace
from tableflow.functions.scalar import clean_text, explode_array
from tableflow.operators import aggregates, joins
from tableflow.sinks.files import write_parquet

CHANNELS = ("store", "web", "phone", "partner")
"""Sales channels with their own pivot column, after trimming and lower-casing."""


def _products(spark: SparkSession, warehouse: str) -> DataFrame:
    return catalog.table(spark, warehouse, "product_master")


def product_master_parquet_write(spark: SparkSession, warehouse: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the product export as Parquet (failing if the target exists
    unless ``mode='overwrite'``) and return the table read back."""
    path = out or workspace.run_folder(spark, "product_master")
    write_parquet(_products(spark, warehouse), path, mode=mode)
    return spark.read.parquet(path)


def tags_exploded(products: DataFrame) -> DataFrame:
    """One row per tag element of each product row, keeping the tag list."""
    return explode_array(products.select("product_id", "tags"), "tags", "tag")


def product_tags_exploded(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per tag element of each product row, keeping the tag list."""
    return tags_exploded(_products(spark, warehouse))


def product_prices_by_key(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per product id every listed price, nulls kept."""
    return aggregates.group_by_key(_products(spark, warehouse), "product_id", "price", "prices")


def channel_units_pivot(transactions: DataFrame) -> DataFrame:
    """Units per product, one column per cleaned sales channel."""
    return aggregates.pivot_sum(transactions, "product_id", clean_text("channel"), CHANNELS, "units").select(
        "product_id", *[F.col(c).cast("bigint").alias(c) for c in CHANNELS]
    )


def product_channel_units_pivot(spark: SparkSession, warehouse: str) -> DataFrame:
    """Units per product in one column per sales channel."""
    return channel_units_pivot(catalog.table(spark, warehouse, "transactions"))


def sale_pairs(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, transaction_id, price) for every sale and product row
    with the same product id, null ids matching each other."""
    left = transactions.select("product_id", "transaction_id")
    right = products.select("product_id", "price")
    return joins.pair_join(left, right, "product_id")


def product_sale_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every (sale, product row) combination per product id."""
    return sale_pairs(catalog.table(spark, warehouse, "transactions"), _products(spark, warehouse))


def sales_cogroup(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id from either table: its sale ids and its listed prices."""
    return joins.cogroup(
        transactions.select("product_id", "transaction_id"),
        products.select("product_id", "price"),
        "product_id",
        "transaction_id",
        "price",
        "transaction_ids",
        "prices",
    )


def product_sales_cogroup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per product id, its sale ids and its listed prices."""
    return sales_cogroup(catalog.table(spark, warehouse, "transactions"), _products(spark, warehouse))


def product_sales_chunks(spark: SparkSession, warehouse: str, size: int = 10_000) -> DataFrame:
    """Per product id its sale ids, in lists of at most ``size``, so that the
    best seller's row stays small however much it sells."""
    return aggregates.collect_in_chunks(catalog.table(spark, warehouse, "transactions"), "product_id", "transaction_id", "transaction_ids", size)


def category_grid(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Every department paired with every distinct product category (null is
    one category).  The department list has a fixed size, checked before it
    is broadcast, so the grid grows only with the number of categories."""
    categories = products.select("category").distinct()
    d = departments.select("dept_id", "dept_name")
    return joins.grid(categories, d).select("dept_id", "dept_name", "category")


def department_category_grid(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every department paired with every product category."""
    return category_grid(catalog.table(spark, warehouse, "departments"), _products(spark, warehouse))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views of their own names)
# --------------------------------------------------------------------------
ALL_PRODUCTS_SQL = "SELECT * FROM product_master"

PRODUCT_TAGS_EXPLODED_SQL = "SELECT product_id, tags, unnest(tags) AS tag FROM product_master"

CHANNEL_UNITS_PIVOT_SQL = """
SELECT product_id,
  CAST(sum(units) FILTER (WHERE lower(trim(channel)) = 'store') AS BIGINT) AS store,
  CAST(sum(units) FILTER (WHERE lower(trim(channel)) = 'web') AS BIGINT) AS web,
  CAST(sum(units) FILTER (WHERE lower(trim(channel)) = 'phone') AS BIGINT) AS phone,
  CAST(sum(units) FILTER (WHERE lower(trim(channel)) = 'partner') AS BIGINT) AS partner
FROM transactions GROUP BY product_id
"""

PRODUCT_SALE_PAIRS_SQL = """
SELECT t.product_id, t.transaction_id, p.price
FROM transactions t JOIN product_master p ON t.product_id IS NOT DISTINCT FROM p.product_id
"""

DEPARTMENT_CATEGORY_GRID_SQL = """
SELECT d.dept_id, d.dept_name, c.category
FROM departments d CROSS JOIN (SELECT DISTINCT category FROM product_master) c
"""
