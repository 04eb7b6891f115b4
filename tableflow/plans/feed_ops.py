"""Table-level operations on the sales feed: counts, statistics, sorts,
samples, windows, outer joins, text export, row delivery and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow import catalog, workspace
from tableflow.operators import aggregates, joins, layout, rows, windows
from tableflow.plans.sales import enrich_sales
from tableflow.sinks.delivery import BatchWriter, LineFolderWriter, deliver_rows
from tableflow.sinks.files import write_text_pairs


def _t(spark: SparkSession, warehouse: str) -> DataFrame:
    return catalog.table(spark, warehouse, "transactions")


def count_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Number of rows in the sales feed, repeats included (0 when empty)."""
    return aggregates.count_rows(_t(spark, warehouse), "n")


def sales_count_by_product(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sale rows per product id; null ids form one group."""
    return aggregates.count_by_key(_t(spark, warehouse), "product_id")


def describe_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of units, one row per statistic."""
    return aggregates.describe_column(_t(spark, warehouse), "units")


def units_partial_aggregate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count and sum of non-null units merged across tasks, and their mean."""
    return aggregates.count_sum_mean(_t(spark, warehouse), "units")


def transactions_by_units_desc(spark: SparkSession, warehouse: str) -> DataFrame:
    """The whole feed ordered by units, largest first, missing units last."""
    return rows.sort_desc(_t(spark, warehouse), "units", tiebreak=["transaction_id", "loaded_at"])


def buyers_by_city_asc(spark: SparkSession, warehouse: str) -> DataFrame:
    """All buyers ordered by city (code point order), missing cities first."""
    return rows.sort_asc(catalog.table(spark, warehouse, "buyers"), "city", tiebreak=["customer_id"])


def top_units_sales(spark: SparkSession, warehouse: str, k: int = 20) -> DataFrame:
    """The ``k`` sale rows with the most units (ties by id, then load time)."""
    order = [F.col("units").desc_nulls_last(), F.col("transaction_id").asc(), F.col("loaded_at").asc()]
    return rows.take_rows(_t(spark, warehouse), k, *order)


def sales_sample_half(spark: SparkSession, warehouse: str, fraction: float = 0.5, seed: int | None = None, repeatable: bool = False) -> DataFrame:
    """A Bernoulli sample of the feed (or a repeatable, hash-based one)."""
    return rows.sample_rows(_t(spark, warehouse), fraction, seed, repeatable)


def customer_units_total_window(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every sale with its customer's total units (null customer is one group)."""
    t = _t(spark, warehouse).select("transaction_id", "customer_id", "units")
    return windows.partition_total(t, ["customer_id"], "units", "customer_units")


def customer_running_units(spark: SparkSession, warehouse: str) -> DataFrame:
    """Running units per customer in sale-time order; tied times share a value."""
    t = _t(spark, warehouse).select("transaction_id", "customer_id", "sold_at", "units")
    return windows.running_sum(t, "customer_id", "sold_at", "units", "running_units")


def sales_with_optional_buyer(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every sale with its buyer's name and city when the buyer is known."""
    t = _t(spark, warehouse).select("customer_id", "transaction_id")
    b = catalog.table(spark, warehouse, "buyers").select("customer_id", "name", "city")
    joined = joins.skew_join(t, b, "customer_id", "left")
    return joined.select("transaction_id", "customer_id", "name", "city")


def buyers_with_optional_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every buyer with each of its sales; one null-sale row per buyer with
    none.  Written as inner join plus unmatched buyers, so the reseller's
    many sales can be split across tasks."""
    t = _t(spark, warehouse).select("customer_id", "transaction_id")
    b = catalog.table(spark, warehouse, "buyers").select("customer_id", "name")
    return joins.preserve_right(t, b, "customer_id").select("customer_id", "name", "transaction_id")


def sale_pairs_text_write(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Write one ``(transaction_id,product_id)`` line per sale; returns the
    folder read back as text."""
    path = out or workspace.run_folder(spark, "sale_pairs")
    write_text_pairs(_t(spark, warehouse), path, "transaction_id", "product_id")
    return spark.read.text(path)


def _enriched(spark: SparkSession, warehouse: str) -> DataFrame:
    return enrich_sales(
        _t(spark, warehouse),
        catalog.table(spark, warehouse, "product_master"),
        catalog.table(spark, warehouse, "buyers"),
    )


def sales_row_delivery(spark: SparkSession, warehouse: str, writer: BatchWriter | None = None, out: str | None = None) -> DataFrame:
    """Deliver every enriched sale to ``writer`` on the executors.

    The default writer commits one JSON Lines file per partition to a folder
    on shared storage; the rows it received are returned.
    """
    enriched = _enriched(spark, warehouse)
    if writer is not None:
        deliver_rows(enriched, writer)
        return enriched
    folder = out or workspace.run_folder(spark, "delivered")
    deliver_rows(enriched.select(F.to_json(F.struct("*"))), LineFolderWriter(folder))
    return spark.read.schema(enriched.schema).json(folder)


def transactions_rebalance(spark: SparkSession, warehouse: str, n: int = 16, out: str | None = None) -> DataFrame:
    """Rewrite the feed as ``n`` files of near-equal row counts; returns it read back."""
    path = out or workspace.run_folder(spark, "transactions_rebalanced")
    layout.rebalance_table(_t(spark, warehouse), path, n)
    return spark.read.parquet(path)


def transactions_compact(spark: SparkSession, warehouse: str, n: int = 4, out: str | None = None) -> DataFrame:
    """Rewrite the feed as at most ``n`` files without a shuffle; returns it read back."""
    path = out or workspace.run_folder(spark, "transactions_compacted")
    layout.compact_table(_t(spark, warehouse), path, n)
    return spark.read.parquet(path)


def enriched_sales_snapshot(spark: SparkSession, warehouse: str) -> DataFrame:
    """The enriched sales frozen in the session's checkpoint folder."""
    return layout.snapshot_table(_enriched(spark, warehouse))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views of their own names)
# --------------------------------------------------------------------------
COUNT_TRANSACTIONS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM transactions"

SALES_COUNT_BY_PRODUCT_SQL = "SELECT product_id, CAST(count(*) AS BIGINT) AS count FROM transactions GROUP BY product_id"

DESCRIBE_UNITS_SQL = """
SELECT 'count' AS summary, CAST(count(units) AS DOUBLE) AS value FROM transactions
UNION ALL SELECT 'mean', avg(units) FROM transactions
UNION ALL SELECT 'stddev', stddev_samp(units) FROM transactions
UNION ALL SELECT 'min', CAST(min(units) AS DOUBLE) FROM transactions
UNION ALL SELECT 'max', CAST(max(units) AS DOUBLE) FROM transactions
"""

UNITS_COUNT_SUM_MEAN_SQL = """
SELECT CAST(count(units) AS BIGINT) AS n, CAST(sum(units) AS BIGINT) AS total,
       CASE WHEN count(units) > 0 THEN CAST(sum(units) AS DOUBLE) / count(units) END AS mean
FROM transactions
"""

TRANSACTIONS_BY_UNITS_DESC_SQL = "SELECT * FROM transactions ORDER BY units DESC NULLS LAST"

BUYERS_BY_CITY_ASC_SQL = "SELECT * FROM buyers ORDER BY city ASC NULLS FIRST"

TOP_UNITS_SALES_SQL = """
SELECT * FROM transactions ORDER BY units DESC NULLS LAST, transaction_id, loaded_at LIMIT 20
"""

CUSTOMER_UNITS_TOTAL_SQL = """
SELECT transaction_id, customer_id, units,
       CAST(sum(units) OVER (PARTITION BY customer_id) AS BIGINT) AS customer_units
FROM transactions
"""

CUSTOMER_RUNNING_UNITS_SQL = """
SELECT transaction_id, customer_id, sold_at, units,
       CAST(sum(units) OVER (PARTITION BY customer_id ORDER BY sold_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_units
FROM transactions
"""

SALES_WITH_OPTIONAL_BUYER_SQL = """
SELECT t.transaction_id, t.customer_id, b.name, b.city
FROM transactions t LEFT JOIN buyers b ON t.customer_id = b.customer_id
"""

BUYERS_WITH_OPTIONAL_SALES_SQL = """
SELECT b.customer_id, b.name, t.transaction_id
FROM transactions t RIGHT JOIN buyers b ON t.customer_id = b.customer_id
"""

SALE_PAIR_LINES_SQL = """
SELECT '(' || CAST(transaction_id AS VARCHAR) || ',' || coalesce(CAST(product_id AS VARCHAR), 'null') || ')' AS value
FROM transactions
"""

ALL_TRANSACTIONS_SQL = "SELECT * FROM transactions"


def _count_sum(state, batch):
    units = batch["units"].dropna()
    return (state[0] + int(units.count()), state[1] + int(units.sum()))


def _merge_count_sum(a, b):
    return (a[0] + b[0], a[1] + b[1])


def units_partial_aggregate_with_functions(spark: SparkSession, warehouse: str) -> DataFrame:
    """``units_partial_aggregate`` through caller fold functions (pandas in
    each partition, one state per partition merged at the end)."""
    from pyspark.sql import functions as F

    states = aggregates.aggregate_with(
        _t(spark, warehouse).select("units"), (0, 0), _count_sum, _merge_count_sum, "n bigint, total bigint"
    )
    return states.select(
        "n",
        F.when(F.col("n") > 0, F.col("total")).alias("total"),
        F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("mean"),
    )
