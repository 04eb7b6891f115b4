"""Reports on the sales feed that look across time: refunds, restatements and
how valuable customers are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow import catalog
from tableflow.functions.scalar import money_sum, multiply, utc_date
from tableflow.operators.layout import snapshot_table
from tableflow.operators.windows import last_before
from tableflow.plans.mart import PRODUCT_VERSIONS_SQL, SALES_MART_SQL, priced_sales, product_versions
from tableflow.plans.sales import LATEST_TRANSACTION_VERSION_SQL, latest_transactions


# --------------------------------------------------------------------------
# Refunds
# --------------------------------------------------------------------------
def refunds(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Every return (negative units) with the purchase it came from, the
    customer's latest of that product before it, and its value at the price of
    that purchase.  Returns without a purchase stay, without a value."""
    returned = sales.filter(F.col("units") < 0).select(
        F.col("transaction_id").alias("return_id"), "customer_id", "product_id", (-F.col("units").cast("bigint")).alias("units_returned"), "sold_at"
    )
    bought = sales.filter(F.col("units") > 0).select("customer_id", "product_id", "sold_at", "transaction_id")
    traced = last_before(returned, bought, ["customer_id", "product_id"], "sold_at", "transaction_id", "purchase")
    traced = traced.withColumns({"purchase_id": F.col("purchase.transaction_id"), "sold_at": F.col("purchase.sold_at")})
    priced = priced_sales(traced.drop("purchase"), versions)
    return priced.select(
        "return_id", "customer_id", "product_id", "units_returned", "purchase_id", F.col("sold_at").alias("purchased_at"),
        multiply("units_returned", "price").alias("refund"),
    )


def returns_refund_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every returned sale, its purchase and its refund."""
    versions = product_versions(catalog.table(spark, warehouse, "product_master"))
    return refunds(latest_transactions(catalog.table(spark, warehouse, "transactions")), versions)


# --------------------------------------------------------------------------
# Restatements
# --------------------------------------------------------------------------
def restatements(transactions: DataFrame) -> DataFrame:
    """How each sale date's number of sales and units changed from one load date
    to the next, with the figures reached; dates without a change are left out.

    A version of a sale adds to its date on the day it loads, and the version
    it replaces is taken off again.  So only these differences are summed up,
    and no report is computed anew for every load date.
    """
    day = transactions.groupBy("transaction_id", utc_date("loaded_at").alias("load_date")).agg(
        F.max_by(F.struct(utc_date("sold_at").alias("sale_date"), F.coalesce("units", F.lit(0)).alias("units")), "loaded_at").alias("now")
    )
    last = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("load_date"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), "now"), F.struct(F.lit(-1).alias("sign"), F.col("last").alias("now")))
    changes = day.withColumn("last", last).select("load_date", F.inline(signed)).filter(F.col("now").isNotNull())
    changes = changes.groupBy(F.col("now.sale_date").alias("sale_date"), "load_date").agg(
        F.sum("sign").alias("sales_change"), F.sum(F.col("sign") * F.col("now.units").cast("bigint")).alias("units_change")
    )
    changes = changes.filter((F.col("sales_change") != 0) | (F.col("units_change") != 0))
    so_far = Window.partitionBy("sale_date").orderBy("load_date")
    figures = [F.sum(f"{c}_change").over(so_far).alias(c) for c in ("sales", "units")]
    return changes.select("sale_date", "load_date", *figures, "sales_change", "units_change")


def sales_report_restatements(spark: SparkSession, warehouse: str) -> DataFrame:
    """How the reported sales of each day were restated as late sales and
    corrections were loaded."""
    return restatements(catalog.table(spark, warehouse, "transactions"))


# --------------------------------------------------------------------------
# Customer scores
# --------------------------------------------------------------------------
def score_bounds(df: DataFrame, value: str, scores: int = 5, slices: int = 200) -> list:
    """The least ``value`` of each score above 1, best first.  A row scores
    best if less than ``1 / scores`` of all rows have a greater value, and so on.

    Only distinct values are ranked, in slices between approximate quantiles,
    so neither frequent values nor the whole column meet in one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    total, fences = counts.agg(F.sum("n"), F.percentile_approx(value, [i / slices for i in range(1, slices)])).first()
    if not total:
        return []
    fence = F.array(*[F.lit(f) for f in sorted(set(fences))])
    counts = counts.withColumn("slice", F.size(F.filter(fence, lambda f: f <= F.col(value))))
    above = counts.groupBy("slice").agg(F.sum("n").alias("all"))
    above = above.select("slice", (F.sum("all").over(Window.orderBy(F.desc("slice"))) - F.col("all")).alias("above"))  # a row a slice
    inside = F.sum("n").over(Window.partitionBy("slice").orderBy(F.desc(value))) - F.col("n")
    ranked = counts.withColumn("inside", inside).join(F.broadcast(above), "slice").withColumn("greater", F.col("above") + F.col("inside"))
    return list(ranked.agg(*[F.min(F.when(F.col("greater") * scores < i * total, F.col(value))) for i in range(1, scores)]).first())


def customer_scores(sales: DataFrame) -> DataFrame:
    """Per customer the last sale, the number of sales and the amount spent,
    each with a score from 1 to 5: 5 minus the fifths of all customers that do
    better.  ``sales`` have ``customer_id``, ``sold_at`` and ``sales_amount``."""
    per = sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("sold_at").alias("last_sold"),
        F.count(F.lit(1)).alias("sales"),
        F.round(F.coalesce(money_sum("sales_amount"), F.lit(0.0)), 2).alias("amount"),
    )

    per = snapshot_table(per)  # a row per customer, which each score needs again

    def score(value: str):
        return sum([F.when(F.col(value) >= F.lit(b), 1).otherwise(0) for b in score_bounds(per, value)], F.lit(1))

    scores = {"recency": "last_sold", "frequency": "sales", "monetary": "amount"}
    return per.select("*", *[score(value).alias(name) for name, value in scores.items()])


def buyer_rfm_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every customer's scores for how recently, how often and for how much
    they bought."""
    feed = catalog.table(spark, warehouse, "transactions")
    versions = product_versions(catalog.table(spark, warehouse, "product_master"))
    current = latest_transactions(feed).select("customer_id", "product_id", "units", "sold_at")
    priced = priced_sales(current, versions, hot_source=feed)
    return customer_scores(priced.withColumn("sales_amount", multiply("units", "price")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views of their own names)
# --------------------------------------------------------------------------
REFUNDS_SQL = f"""
WITH t AS ({LATEST_TRANSACTION_VERSION_SQL}), v AS ({PRODUCT_VERSIONS_SQL}),
r AS (
  SELECT r.*, p.transaction_id AS purchase_id, p.sold_at AS purchased_at,
         row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.sold_at DESC NULLS LAST, p.transaction_id DESC) AS n
  FROM t r LEFT JOIN t p
    ON p.units > 0 AND p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.sold_at < r.sold_at
  WHERE r.units < 0
)
SELECT r.transaction_id AS return_id, r.customer_id, r.product_id, -CAST(r.units AS BIGINT) AS units_returned,
       r.purchase_id, r.purchased_at, -r.units * v.price AS refund
FROM r LEFT JOIN v ON r.product_id = v.product_id AND r.purchased_at >= v.valid_from
                  AND (v.valid_to IS NULL OR r.purchased_at < v.valid_to)
WHERE r.n = 1
"""

RESTATEMENTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date FROM transactions),
seen AS (
  SELECT d.load_date, t.transaction_id, arg_max(struct_pack(s := t.sold_at, u := t.units), t.loaded_at) AS v
  FROM days d JOIN transactions t ON CAST(timezone('UTC', t.loaded_at) AS DATE) <= d.load_date
  GROUP BY 1, 2
), report AS (
  SELECT CAST(timezone('UTC', v.s) AS DATE) AS sale_date, load_date, count(*) AS sales, coalesce(sum(v.u), 0) AS units
  FROM seen GROUP BY 1, 2
), grid AS (
  SELECT s.sale_date, d.load_date, coalesce(r.sales, 0) AS sales, coalesce(r.units, 0) AS units
  FROM (SELECT DISTINCT sale_date FROM report) s CROSS JOIN days d LEFT JOIN report r USING (sale_date, load_date)
), steps AS (
  SELECT *, sales - coalesce(lag(sales) OVER w, 0) AS sales_change, units - coalesce(lag(units) OVER w, 0) AS units_change
  FROM grid WINDOW w AS (PARTITION BY sale_date ORDER BY load_date)
)
SELECT sale_date, load_date, CAST(sales AS BIGINT) AS sales, CAST(units AS BIGINT) AS units,
       CAST(sales_change AS BIGINT) AS sales_change, CAST(units_change AS BIGINT) AS units_change
FROM steps WHERE sales_change <> 0 OR units_change <> 0
"""

CUSTOMER_SCORES_SQL = f"""
WITH c AS (
  SELECT m.customer_id, max(t.sold_at) AS last_sold, CAST(count(*) AS BIGINT) AS sales,
         round(coalesce(CAST(sum(CAST(m.sales_amount AS DECIMAL(38, 10))) AS DOUBLE), 0), 2) AS amount
  FROM ({SALES_MART_SQL}) m JOIN ({LATEST_TRANSACTION_VERSION_SQL}) t USING (transaction_id)
  WHERE m.customer_id IS NOT NULL GROUP BY 1
)
SELECT *, CAST(5 - (5 * (rank() OVER (ORDER BY last_sold DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency,
       CAST(5 - (5 * (rank() OVER (ORDER BY sales DESC) - 1)) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(5 - (5 * (rank() OVER (ORDER BY amount DESC) - 1)) // count(*) OVER () AS INTEGER) AS monetary
FROM c
"""
