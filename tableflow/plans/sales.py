"""Retail sales: enrichment, the keyed sales store, quarantine and reports.

Inputs are the sales feed ``transactions`` (the largest table; repeats and
corrections included), the product export ``product_master`` (a product id
may be listed more than once) and the customer master ``buyers``.

Scale notes.  The feed is joined to two tables that also grow, so neither is
broadcast whole.  Feed-to-dimension joins go through ``skew_join``: the few
product or customer ids with more rows than one task should take (the best
seller, the reseller) are salted, so their rows spread over many join tasks
while only their own dimension rows are repeated.  Hot ids are counted on
the raw feed's key column.  Aggregates pre-aggregate in map tasks before any
shuffle, and money is summed exactly so totals do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow import catalog, workspace
from tableflow.functions.scalar import clean_text, money_sum, multiply, multiply_as_numbers, utc_date
from tableflow.operators.aggregates import count_by_key, heavy_hitters
from tableflow.operators.joins import skew_join
from tableflow.operators.rows import latest_per_key, take_rows
from tableflow.sinks.fan_out import fan_out
from tableflow.sinks.files import read_json_folder, write_json
from tableflow.sinks.loads import current_rows, loads, read_loads, write_load

SALE_KEY = "transaction_id"

STORE_COLUMNS = [
    "transaction_id",
    "product_id",
    "customer_id",
    "product_name",
    "customer_name",
    "units",
    "sales_amount",
    "loaded_at",
]


def _tables(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        catalog.table(spark, warehouse, "transactions"),
        catalog.table(spark, warehouse, "product_master"),
        catalog.table(spark, warehouse, "buyers"),
    )


# --------------------------------------------------------------------------
# Enrichment
# --------------------------------------------------------------------------
def enrich_sales(transactions: DataFrame, products: DataFrame, buyers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (sale row, matching product row, matching buyer).

    ``salesamount`` is units x price as an unrounded double.  Sales whose
    product or buyer is null or unknown are dropped; a product listed twice
    gives two rows.  Columns: transaction_id, product_id, productname,
    customername, salesamount, and the sale columns named in ``keep``.
    """
    s = transactions.select("transaction_id", "product_id", "customer_id", "units", *keep)
    p = products.select("product_id", F.col("name").alias("productname"), "price")
    b = buyers.select("customer_id", F.col("name").alias("customername"))
    j = skew_join(s, p, "product_id", "inner")
    j = skew_join(j, b, "customer_id", "inner", hot_source=s)
    return j.select(
        "transaction_id",
        "product_id",
        "productname",
        "customername",
        multiply("units", "price").alias("salesamount"),
        *keep,
    )


def as_text(df: DataFrame, typed: Sequence[str] = ()) -> DataFrame:
    """Every column as its text (numbers in decimal), as an untyped source
    such as a header-only CSV read would deliver it; those named in ``typed``
    stay as they are."""
    return df.select(*[F.col(c) if c in typed else F.col(c).cast("string").alias(c) for c in df.columns])


def enrich_sales_text(transactions: DataFrame, products: DataFrame, buyers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The enrichment over all-text inputs.

    Ids join as text (``07`` does not match ``7``); the amount multiplies the
    units and price parsed as numbers and is null, never an error, when
    either is not a number.  Columns: transaction_id, product_id,
    product_name, customer_name (text) and sales_amount (double), and the sale
    columns named in ``keep``.
    """
    s = transactions.select("transaction_id", "product_id", "customer_id", "units", *keep)
    p = products.select("product_id", F.col("name").alias("product_name"), "price")
    b = buyers.select("customer_id", F.col("name").alias("customer_name"))
    j = skew_join(s, p, "product_id", "inner")
    j = skew_join(j, b, "customer_id", "inner", hot_source=s)
    return j.select(
        "transaction_id",
        "product_id",
        "product_name",
        "customer_name",
        multiply_as_numbers("units", "price").alias("sales_amount"),
        *keep,
    )


def _append_to_store(spark: SparkSession, rows: DataFrame, store_path: str | None, name: str) -> DataFrame:
    """Load ``rows``, whose versions are told apart by ``loaded_at``, and return
    them as stored."""
    path = store_path or workspace.run_folder(spark, name)
    return read_loads(spark, path, write_load(rows, path)).drop("loaded_at", "load")


def sales_enrichment_typed(spark: SparkSession, warehouse: str, store_path: str | None = None) -> DataFrame:
    """Enrich the sales feed and append the rows to the keyed sales store
    (``SalesCFamily``); returns the appended rows."""
    t, p, b = _tables(spark, warehouse)
    return _append_to_store(spark, enrich_sales(t, p, b, ["loaded_at"]), store_path, "SalesCFamily")


def sales_enrichment_text(spark: SparkSession, warehouse: str, store_path: str | None = None) -> DataFrame:
    """The enrichment with every input read as text, appended to a keyed
    store; returns the appended rows.  Only the load time, by which the store
    tells versions apart, stays a timestamp."""
    t, p, b = _tables(spark, warehouse)
    rows = enrich_sales_text(as_text(t, ["loaded_at"]), as_text(p), as_text(b), ["loaded_at"])
    return _append_to_store(spark, rows, store_path, "sales_text")


# --------------------------------------------------------------------------
# Current versions and the keyed sales store
# --------------------------------------------------------------------------
def latest_transactions(transactions: DataFrame) -> DataFrame:
    """The current version of each sale: its row with the latest load time."""
    return latest_per_key(transactions, [SALE_KEY], "loaded_at")


def latest_products(products: DataFrame) -> DataFrame:
    """The current row of each product: its latest export."""
    return latest_per_key(products, ["product_id"], "updated_at")


def store_rows(
    sales: DataFrame,
    products: DataFrame,
    buyers: DataFrame,
    keep: Sequence[str] = (),
    hot_source: DataFrame | None = None,
    salted: bool = True,
) -> DataFrame:
    """Store rows for sales: each sale is priced by ``products`` (one current
    row per product id) and named by its buyer.

    A sale whose product or buyer is missing is kept with ``matched`` false: it
    still replaces older versions of its id, so a newer unmatched version removes
    an older matched one, exactly as if the whole history had been enriched at
    once.  ``keep`` names extra sale
    columns carried along; ``hot_source`` (default ``sales``) is where hot
    product and customer ids are counted.  ``salted=False`` uses plain left
    joins, for inputs of bounded size such as one stream micro-batch joined
    to dimensions already reduced to its ids.
    """
    src = sales if hot_source is None else hot_source
    sales = sales.select("transaction_id", "product_id", "customer_id", "units", "loaded_at", *keep)
    prod = products.select(
        "product_id", F.col("name").alias("product_name"), "price", F.lit(True).alias("__p")
    )
    buy = buyers.select("customer_id", F.col("name").alias("customer_name"), F.lit(True).alias("__b"))
    if salted:
        j = skew_join(sales, prod, "product_id", "left", hot_source=src)
        j = skew_join(j, buy, "customer_id", "left", hot_source=src)
    else:
        j = sales.join(prod, "product_id", "left").join(buy, "customer_id", "left")
    return j.select(
        *[
            multiply("units", "price").alias(c) if c == "sales_amount" else F.col(c)
            for c in STORE_COLUMNS
        ],
        (F.col("__p").isNotNull() & F.col("__b").isNotNull()).alias("matched"),
        *keep,
    )


def sales_store(spark: SparkSession, path: str) -> DataFrame:
    """The sales store at ``path``: one row per transaction id, the latest
    ``loaded_at`` winning."""
    return current_rows(spark, path, [SALE_KEY], "loaded_at").filter("matched").select(STORE_COLUMNS)


def sales_store_upsert(spark: SparkSession, warehouse: str, store_path: str | None = None) -> DataFrame:
    """Upsert the whole feed into the keyed sales store and return the store:
    one current, enriched row per transaction id."""
    t, p, b = _tables(spark, warehouse)
    path = store_path or workspace.run_folder(spark, "sales_store")
    write_load(store_rows(latest_transactions(t), latest_products(p), b, hot_source=t), path)
    return sales_store(spark, path)


def load_pending_batches(
    spark: SparkSession, feed: DataFrame, products: DataFrame, buyers: DataFrame, store_path: str, max_batches: int | None = None
) -> list[int]:
    """Apply the feed's load batches that come after the last one in the store,
    in order of ``batch_no``; returns their numbers.

    The batches of one call (at most ``max_batches``) are one load, numbered as
    the last of them.  It is in the store as a whole or not at all, so a job
    that was stopped goes on after the last complete load.
    """
    done = loads(spark, store_path)
    new = feed.filter(F.col("batch_no") > F.lit(done[-1])) if done else feed
    pending = [r[0] for r in new.select("batch_no").distinct().orderBy("batch_no").collect()][:max_batches]
    if pending:
        rows = new.filter(F.col("batch_no") <= F.lit(pending[-1]))
        write_load(store_rows(rows, latest_products(products), buyers), store_path, pending[-1])
    return pending


def sales_incremental_restart(
    spark: SparkSession, warehouse: str, store_path: str | None = None, batches_per_step: int = 100
) -> DataFrame:
    """Apply the feed step by step (resuming any earlier run on the same store)
    and return the resulting store."""
    t, p, b = _tables(spark, warehouse)
    path = store_path or workspace.run_folder(spark, "sales_incremental")
    while load_pending_batches(spark, t, p, b, path, batches_per_step):
        pass
    return sales_store(spark, path)


# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------
def flagged_sales(transactions: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """The enriched sales and those that the enrichment drops, told apart by
    ``reason``: null, or the first of null_product, unknown_product,
    null_customer and unknown_customer that holds.

    A sale that is dropped comes once, even if its product is listed twice.
    """
    listed = F.row_number().over(Window.partitionBy("product_id").orderBy("updated_at"))
    p = products.select("product_id", F.col("name").alias("productname"), "price", listed.alias("__listed"))
    b = buyers.select("customer_id", F.col("name").alias("customername"), F.lit(True).alias("__buyer"))
    s = transactions.select("transaction_id", "product_id", "customer_id", "units", "loaded_at")
    j = skew_join(skew_join(s, p, "product_id", "left"), b, "customer_id", "left", hot_source=s)
    reason = (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(F.col("__listed").isNull(), "unknown_product")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("__buyer").isNull(), "unknown_customer")
    )
    flagged = j.withColumns({"reason": reason, "salesamount": multiply("units", "price")})
    return flagged.filter(F.col("reason").isNull() | (F.coalesce("__listed", F.lit(1)) == 1)).drop("__listed", "__buyer")


def sales_quarantine_unmatched(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Write unmatched sales to a quarantine table and matched ones to the
    enriched table, from one pass over the feed; returns the quarantine."""
    root = out or workspace.run_folder(spark, "sales_quarantine")
    dropped = ["transaction_id", "product_id", "customer_id", "loaded_at", "reason"]
    matched = ["transaction_id", "product_id", "productname", "customername", "salesamount"]
    fan_out(
        flagged_sales(*_tables(spark, warehouse)),
        [
            lambda df: df.filter(F.col("reason").isNotNull()).select(dropped).write.parquet(f"{root}/quarantine"),
            lambda df: df.filter(F.col("reason").isNull()).select(matched).write.parquet(f"{root}/enriched"),
        ],
    )
    return spark.read.parquet(f"{root}/quarantine")


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------
def revenue_by_city_category(transactions: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """Matched sale rows, units and amount per (buyer city, product category)."""
    s = transactions.select("product_id", "customer_id", "units")
    p = products.select("product_id", "category", "price")
    b = buyers.select("customer_id", "city")
    j = skew_join(s, p, "product_id", "inner")
    j = skew_join(j, b, "customer_id", "inner", hot_source=s)
    return j.groupBy("city", "category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum(multiply("units", "price")).alias("amount"),
    )


def top_products_by_revenue(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest summed amount (ties by id, null
    amounts last), ranked 1..k."""
    per = enriched.groupBy("product_id").agg(
        money_sum("salesamount").alias("amount"), F.count(F.lit(1)).alias("sales")
    )
    top = take_rows(per, k, F.col("amount").desc_nulls_last(), F.col("product_id").asc())
    w = Window.orderBy(F.col("amount").desc_nulls_last(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "amount", "sales")


def daily_sales_by_channel(current: DataFrame) -> DataFrame:
    """Sales and units per UTC sale day and cleaned channel."""
    return current.groupBy(
        utc_date("sold_at").alias("sale_date"), clean_text("channel").alias("channel")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("units").cast("bigint").alias("units"))


def customer_sales_summary(current: DataFrame, products_now: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """Per non-null customer: sales, units, amount, first and last sale time.

    ``hot_source`` (default ``current``) is where hot product ids are counted.
    """
    p = products_now.select("product_id", "price")
    j = skew_join(current.filter(F.col("customer_id").isNotNull()), p, "product_id", "left", hot_source=hot_source)
    return j.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum(multiply("units", "price")).alias("amount"),
        F.min("sold_at").alias("first_sold"),
        F.max("sold_at").alias("last_sold"),
    )


def buyer_orders(buyers: DataFrame, current: DataFrame) -> DataFrame:
    """One row per buyer with at least one current sale, its sales nested as
    a list of (transaction_id, product_id, units, sold_at) structs.

    The sales are reduced to one struct list per customer before the join, so
    the join sees one row per key on each side.  A buyer's row holds all its
    sales, so the largest buyer bounds the row size.
    """
    per = current.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.collect_list(F.struct("transaction_id", "product_id", "units", "sold_at")).alias("sales")
    )
    return buyers.select("customer_id", "name", "city").join(per, "customer_id")


def units_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of non-null units per cleaned
    channel (Greenwald-Khanna sketches merged across tasks; each result is an
    actual value, with rank error at most 1/accuracy of the group size)."""
    q = F.percentile_approx("units", [0.5, 0.95], accuracy)
    return (
        transactions.filter(F.col("units").isNotNull())
        .groupBy(clean_text("channel").alias("channel"))
        .agg(q.alias("q"))
        .select("channel", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))
    )


def distinct_buyers_per_product(transactions: DataFrame) -> DataFrame:
    """Distinct non-null buyers per non-null product.

    Counted exactly: Spark plans a single distinct count as two aggregations
    (first de-duplicating (product, customer) pairs in each map task, then
    counting), which ships at most one row per pair.  A per-product sketch
    would cost kilobytes of state per product - more than the pairs it
    summarizes when, as here, most products have few buyers.
    """
    return (
        transactions.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").cast("bigint").alias("buyers_est"))
    )


def top_products(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null products with their row counts.

    Counts are exact (a partial aggregation, one row per product and task in
    the shuffle) and the top-k keeps ``k`` rows per partition.
    """
    counts = count_by_key(transactions.filter(F.col("product_id").isNotNull()), "product_id")
    return take_rows(counts, k, F.col("count").desc(), F.col("product_id").asc()).select(
        "product_id", F.col("count").alias("count_est")
    )


ROWS_PER_PART = 1_000_000
"""Sale rows that one task groups by id."""


def sale_corrections(transactions: DataFrame) -> DataFrame:
    """Sales delivered in more than one version (corrections): per
    transaction id, the number of distinct load times, the first and last
    load time, and the units of the first and of the last version.

    Exact re-deliveries share a load time and count once.  One aggregation
    per id (ids are never hot), after removing exact copies.  Nearly every row
    is a group of its own, so the rows are dealt out by id first, in parts of
    about ``ROWS_PER_PART``: a task's memory then does not grow with the feed.
    """
    parts = transactions.count() // ROWS_PER_PART + 1
    versions = transactions.select(SALE_KEY, "loaded_at", "units").repartition(parts, SALE_KEY).distinct()
    return (
        versions.groupBy(SALE_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            F.min_by("units", "loaded_at").alias("first_units"),
            F.max_by("units", "loaded_at").alias("last_units"),
        )
        .filter(F.col("versions") >= 2)
    )


LATE_AFTER_MICROS = 86_400_000_000
"""A sale counts as late when it loads more than one day after it happened."""


def late_arrivals(transactions: DataFrame) -> DataFrame:
    """Per load batch: rows, rows loaded more than a day after the sale, and
    the largest delay in hours - the figures behind a stream's allowed
    lateness."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("sold_at")
    return transactions.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("late_sales"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------
def sale_corrections_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Corrected sales of the feed with their first and last versions."""
    return sale_corrections(catalog.table(spark, warehouse, "transactions"))


def late_arrivals_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Late-arrival figures of the feed per load batch."""
    return late_arrivals(catalog.table(spark, warehouse, "transactions"))



def revenue_by_city_category_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sales, units and amount per buyer city and product category."""
    return revenue_by_city_category(*_tables(spark, warehouse))


def top_products_by_revenue_job(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest sales amount, ranked."""
    return top_products_by_revenue(enrich_sales(*_tables(spark, warehouse)), k)


def daily_sales_by_channel_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sales and units per UTC day and cleaned channel, current versions only."""
    return daily_sales_by_channel(latest_transactions(catalog.table(spark, warehouse, "transactions")))


def customer_sales_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per customer: sales, units, amount, first and last sale time."""
    t, p, _ = _tables(spark, warehouse)
    return customer_sales_summary(latest_transactions(t), latest_products(p), hot_source=t)


def buyer_orders_nested_json(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Write one JSON document per buyer with current sales (overwriting the
    folder) and return the documents read back."""
    t, _, b = _tables(spark, warehouse)
    docs = buyer_orders(b, latest_transactions(t))
    path = out or workspace.run_folder(spark, "buyer_orders")
    write_json(docs, path, mode="overwrite")
    return read_json_folder(spark, path, docs.schema)


def heavy_hitter_products(spark: SparkSession, warehouse: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sale rows."""
    return heavy_hitters(catalog.table(spark, warehouse, "transactions"), "product_id", share)


def approx_units_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Approximate median and 95th percentile of units per cleaned channel."""
    return units_quantiles(catalog.table(spark, warehouse, "transactions"))


def approx_distinct_buyers_per_product(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct buyers per product (exact, within any stated error)."""
    return distinct_buyers_per_product(catalog.table(spark, warehouse, "transactions"))


def approx_top_products(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent products with their counts."""
    return top_products(catalog.table(spark, warehouse, "transactions"), k)


def latest_transaction_version(spark: SparkSession, warehouse: str) -> DataFrame:
    """The current version of every sale."""
    return latest_transactions(catalog.table(spark, warehouse, "transactions"))


def product_latest_price(spark: SparkSession, warehouse: str) -> DataFrame:
    """The current row of every product."""
    return latest_products(catalog.table(spark, warehouse, "product_master"))


def transactions_dedup_exact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each distinct sale row once (exact re-deliveries removed)."""
    return catalog.table(spark, warehouse, "transactions").distinct()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views of their own names)
# --------------------------------------------------------------------------
ENRICHED_SALES_SQL = """
SELECT t.transaction_id, t.product_id, p.name AS productname, b.name AS customername,
       t.units * p.price AS salesamount
FROM transactions t
JOIN product_master p ON t.product_id = p.product_id
JOIN buyers b ON t.customer_id = b.customer_id
"""

ENRICHED_SALES_TEXT_SQL = """
SELECT CAST(t.transaction_id AS VARCHAR) AS transaction_id, CAST(t.product_id AS VARCHAR) AS product_id,
       p.name AS product_name, b.name AS customer_name,
       TRY_CAST(CAST(t.units AS VARCHAR) AS DOUBLE) * TRY_CAST(CAST(p.price AS VARCHAR) AS DOUBLE) AS sales_amount
FROM transactions t
JOIN product_master p ON CAST(t.product_id AS VARCHAR) = CAST(p.product_id AS VARCHAR)
JOIN buyers b ON CAST(t.customer_id AS VARCHAR) = CAST(b.customer_id AS VARCHAR)
"""

LATEST_TRANSACTION_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM transactions
) WHERE rn = 1
"""

PRODUCT_LATEST_PRICE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_master
) WHERE rn = 1
"""

SALES_STORE_SQL = f"""
WITH t AS ({LATEST_TRANSACTION_VERSION_SQL}), p AS ({PRODUCT_LATEST_PRICE_SQL})
SELECT t.transaction_id, t.product_id, t.customer_id, p.name AS product_name, b.name AS customer_name,
       t.units, t.units * p.price AS sales_amount, t.loaded_at
FROM t JOIN p ON t.product_id = p.product_id JOIN buyers b ON t.customer_id = b.customer_id
"""

UNMATCHED_SALES_SQL = """
SELECT * FROM (
  SELECT t.transaction_id, t.product_id, t.customer_id, t.loaded_at,
    CASE WHEN t.product_id IS NULL THEN 'null_product'
         WHEN NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_id = t.product_id) THEN 'unknown_product'
         WHEN t.customer_id IS NULL THEN 'null_customer'
         WHEN NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = t.customer_id) THEN 'unknown_customer'
    END AS reason
  FROM transactions t
) WHERE reason IS NOT NULL
"""

REVENUE_BY_CITY_CATEGORY_SQL = """
SELECT b.city, p.category, CAST(count(*) AS BIGINT) AS sales, CAST(sum(t.units) AS BIGINT) AS units,
       CAST(sum(CAST(t.units * p.price AS DECIMAL(38, 10))) AS DOUBLE) AS amount
FROM transactions t
JOIN product_master p ON t.product_id = p.product_id
JOIN buyers b ON t.customer_id = b.customer_id
GROUP BY b.city, p.category
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH per AS (
  SELECT product_id, CAST(sum(CAST(salesamount AS DECIMAL(38, 10))) AS DOUBLE) AS amount,
         CAST(count(*) AS BIGINT) AS sales
  FROM ({ENRICHED_SALES_SQL}) GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, amount, sales
FROM per ORDER BY amount DESC NULLS LAST, product_id LIMIT 10
"""

DAILY_SALES_BY_CHANNEL_SQL = f"""
SELECT CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, lower(trim(channel)) AS channel,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(units) AS BIGINT) AS units
FROM ({LATEST_TRANSACTION_VERSION_SQL}) GROUP BY 1, 2
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH t AS ({LATEST_TRANSACTION_VERSION_SQL}), p AS ({PRODUCT_LATEST_PRICE_SQL})
SELECT t.customer_id, CAST(count(*) AS BIGINT) AS sales, CAST(sum(t.units) AS BIGINT) AS units,
       CAST(sum(CAST(t.units * p.price AS DECIMAL(38, 10))) AS DOUBLE) AS amount,
       min(t.sold_at) AS first_sold, max(t.sold_at) AS last_sold
FROM t LEFT JOIN p ON t.product_id = p.product_id
WHERE t.customer_id IS NOT NULL GROUP BY t.customer_id
"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM transactions) AS share
FROM transactions WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM transactions)
"""

DISTINCT_BUYERS_PER_PRODUCT_SQL = """
SELECT product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers_est
FROM transactions WHERE product_id IS NOT NULL GROUP BY product_id
"""

TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS count_est FROM transactions
WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 10
"""

DISTINCT_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"

SALE_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT transaction_id, loaded_at, units FROM transactions),
r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS up,
            row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS down
  FROM v
)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS versions, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded, max(units) FILTER (WHERE up = 1) AS first_units,
       max(units) FILTER (WHERE down = 1) AS last_units
FROM r GROUP BY transaction_id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT batch_no, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sold_at) > 86400000000) AS BIGINT) AS late_sales,
       max(epoch_us(loaded_at) - epoch_us(sold_at)) / 3600000000.0 AS max_delay_hours
FROM transactions GROUP BY batch_no
"""
