"""The sales warehouse: price history, buyers and sales at the price of their day,
and what is known about buyers from it.

A sale counts once, in its latest version.  A product's price is the one that
was listed when the sale happened, so later changes never alter earlier sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow import catalog, workspace
from tableflow.functions.scalar import multiply, utc_date
from tableflow.operators.joins import skew_join
from tableflow.operators.windows import adjacent_row
from tableflow.plans.sales import LATEST_TRANSACTION_VERSION_SQL, latest_transactions


def product_versions(products: DataFrame) -> DataFrame:
    """Every version of every product with ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive; null for the current one).  Copies of a version
    count once."""
    versions = products.dropDuplicates(["product_id", "updated_at"])
    versions = adjacent_row(versions, "product_id", "updated_at", [], ["updated_at"], "__next", bucket="year")
    kept = [c for c in products.columns if c != "updated_at"]
    return versions.select(*kept, F.col("updated_at").alias("valid_from"), F.col("__next.updated_at").alias("valid_to"))


def priced_sales(sales: DataFrame, versions: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """``sales`` with ``product_version`` and ``price`` of the version that was
    valid at ``sold_at``, both null if there was none.

    Versions don't overlap, so no sale is multiplied.  The best seller's sales
    are spread over several tasks, which get its few versions each.
    """
    prices = versions.select("product_id", F.col("valid_from").alias("product_version"), "price", "valid_to")
    sold = F.col("sold_at")
    valid = (sold >= F.col("product_version")) & (F.col("valid_to").isNull() | (sold < F.col("valid_to")))
    return skew_join(sales, prices, "product_id", "left", hot_source=hot_source, condition=valid).drop("valid_to")


def mart_sales(transactions: DataFrame, versions: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per transaction id: its date, price, amount and whether its
    buyer is known.  Sales of unknown products or buyers stay."""
    current = latest_transactions(transactions).select("transaction_id", "product_id", "customer_id", "units", "sold_at")
    priced = priced_sales(current, versions, hot_source=transactions)
    known = buyers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    return skew_join(priced, known, "customer_id", "left", hot_source=transactions).select(
        "transaction_id",
        "product_id",
        "customer_id",
        utc_date("sold_at").alias("sale_date"),
        "product_version",
        "units",
        "price",
        multiply("units", "price").alias("sales_amount"),
        F.coalesce(F.col("__known"), F.lit(False)).alias("buyer_known"),
    )


def sales_mart_load(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Build the sales warehouse in ``out``: tables ``product_versions``,
    ``buyers`` and ``sales``; returns the sales."""
    root = (out or workspace.run_folder(spark, "sales_mart")).rstrip("/")
    buyers = catalog.table(spark, warehouse, "buyers")
    product_versions(catalog.table(spark, warehouse, "product_master")).write.parquet(f"{root}/product_versions")
    buyers.write.parquet(f"{root}/buyers")
    versions = spark.read.parquet(f"{root}/product_versions")
    mart_sales(catalog.table(spark, warehouse, "transactions"), versions, buyers).write.parquet(f"{root}/sales")
    return spark.read.parquet(f"{root}/sales")


def next_purchases(sales: DataFrame) -> DataFrame:
    """How often buyers purchase one product right after another: per pair
    ``times`` and, in ``buyers``, by how many customers.

    Rows without a customer or product are left out.  A customer's purchases go
    by ``sold_at``, then ``transaction_id``; days are ordered on their own, so a
    reseller's sales never meet in one task.
    """
    bought = sales.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    bought = bought.select("customer_id", "product_id", "sold_at", "transaction_id")
    pairs = adjacent_row(bought, "customer_id", "sold_at", ["transaction_id"], ["product_id"], "__next")
    pairs = pairs.filter(F.col("__next").isNotNull()).withColumn("next_product_id", F.col("__next.product_id"))
    per_buyer = pairs.groupBy("product_id", "next_product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_buyer.groupBy("product_id", "next_product_id").agg(
        F.sum("n").alias("times"), F.count(F.lit(1)).alias("buyers")
    )


def product_next_purchase(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which product buyers purchase next after each product."""
    return next_purchases(latest_transactions(catalog.table(spark, warehouse, "transactions")))


def retention_cohorts(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the buyers who purchased
    then, and their share of the cohort.

    The sales are reduced to one row per buyer and UTC month before anything
    else, so a buyer's group is as long as the calendar at most.
    """
    day = utc_date("sold_at")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    active = sales.filter(F.col("customer_id").isNotNull()).select("customer_id", month).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return counts.select(first_day.alias("cohort_month"), "months_since", "buyers", (F.col("buyers") / size).alias("share"))


def buyer_retention_cohorts(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many buyers come back, by month of first purchase."""
    return retention_cohorts(latest_transactions(catalog.table(spark, warehouse, "transactions")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views of their own names)
# --------------------------------------------------------------------------
PRODUCT_VERSIONS_SQL = """
SELECT * EXCLUDE (updated_at), updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to
FROM (SELECT DISTINCT ON (product_id, updated_at) * FROM product_master)
"""

SALES_MART_SQL = f"""
SELECT t.transaction_id, t.product_id, t.customer_id, CAST(timezone('UTC', t.sold_at) AS DATE) AS sale_date,
       v.valid_from AS product_version, t.units, v.price, t.units * v.price AS sales_amount,
       coalesce(t.customer_id IN (SELECT customer_id FROM buyers), false) AS buyer_known
FROM ({LATEST_TRANSACTION_VERSION_SQL}) t
LEFT JOIN ({PRODUCT_VERSIONS_SQL}) v
  ON t.product_id = v.product_id AND t.sold_at >= v.valid_from AND (v.valid_to IS NULL OR t.sold_at < v.valid_to)
"""

NEXT_PURCHASES_SQL = f"""
SELECT product_id, next_product_id, CAST(count(*) AS BIGINT) AS times, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM (
  SELECT customer_id, product_id,
         lead(product_id) OVER (PARTITION BY customer_id ORDER BY sold_at, transaction_id) AS next_product_id
  FROM ({LATEST_TRANSACTION_VERSION_SQL}) WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
) WHERE next_product_id IS NOT NULL GROUP BY 1, 2
"""

RETENTION_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', timezone('UTC', sold_at)) AS m
  FROM ({LATEST_TRANSACTION_VERSION_SQL}) WHERE customer_id IS NOT NULL
), c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM a),
n AS (SELECT cohort, datediff('month', cohort, m) AS months_since, count(*) AS buyers FROM c GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, CAST(buyers AS BIGINT) AS buyers,
       buyers / max(buyers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS share
FROM n
"""
