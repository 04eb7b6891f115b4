"""The sales feed as a stream: enrichment into the keyed store, duplicate
removal and hourly units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableflow.functions.scalar import clean_text
from tableflow.operators.layout import snapshot_table
from tableflow.plans.sales import latest_products, sales_store, store_rows
from tableflow.sinks.loads import current_rows, write_load

FILES_PER_TRIGGER = 100
"""Landed files that one micro-batch takes at most."""


def _feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int) -> DataFrame:
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_sales_into_store(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    buyers: DataFrame,
    store_path: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich each micro-batch of landed sales and upsert it by transaction id.

    A later ``loaded_at`` replaces an earlier one and an older version that
    arrives late never replaces a newer one, so the store ends equal to a
    single whole-feed upsert whatever the batch sizes (versions are resolved
    when the store is read, so a micro-batch is written without a shuffle).
    A repeated micro-batch only adds copies.  The current product rows and the
    buyers are frozen once, not recomputed per micro-batch.
    """
    prods = snapshot_table(latest_products(products))
    buys = snapshot_table(buyers.select("customer_id", "name"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            # Only the dimension rows this micro-batch can match take part in
            # its joins, so the (large) dimensions are scanned but not
            # shuffled for every micro-batch; the reduced sides are small
            # enough for adaptive execution to broadcast, and a micro-batch is
            # bounded by its trigger, so plain joins replace salted ones.
            p = prods.join(rows.select("product_id").distinct(), "product_id", "left_semi")
            b = buys.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
            write_load(store_rows(rows, p, b, salted=False), store_path, batch_id)
        finally:
            rows.unpersist()

    writer = _feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_stream_enrichment(
    spark: SparkSession, source: str, products: DataFrame, buyers: DataFrame, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Run the enrichment stream until the landed files are consumed and
    return the store."""
    _run(stream_sales_into_store(spark, source, products, buyers, f"{root}/store", f"{root}/checkpoint", max_files_per_trigger))
    return sales_store(spark, f"{root}/store")


def stream_dedup(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Append each distinct sale row once to a Parquet table, in whatever order
    the files land.

    Copies may come at any time, so there is no watermark: the executors keep
    a row's key for as long as the stream lives.  Rows that agree in transaction
    id and load time are copies.
    """
    rows = _feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["transaction_id", "loaded_at"])
    return rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)


def sales_stream_dedup(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Run the duplicate-removal stream until the landed files are consumed; returns the distinct rows."""
    _run(stream_dedup(spark, source, f"{root}/rows", f"{root}/checkpoint", max_files_per_trigger))
    return spark.read.schema(spark.read.parquet(source).schema).parquet(f"{root}/rows")


def stream_hourly_units(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Sales and units per UTC sale hour and cleaned channel.

    A sale counts however late it arrives, unless ``lateness`` is given: then
    one that was loaded more than so long after it happened is left out.  That
    depends on the sale alone, not on how the files fall into micro-batches.
    The stream keeps a sum per hour and channel, which grows with the
    calendar and not with the sales.  Each micro-batch's updated hours are a
    load of a keyed table, whose current rows are every hour's latest figures.
    """
    feed = _feed_stream(spark, source, max_files_per_trigger)
    if lateness:
        feed = feed.filter(F.col("loaded_at") <= F.col("sold_at") + F.expr(f"interval {lateness}"))
    agg = (
        feed.groupBy(F.window("sold_at", "1 hour").alias("w"), clean_text("channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("units").cast("bigint").alias("units"))
        .select(F.col("w.start").alias("hour_start"), "channel", "sales", "units")
    )
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda hours, batch_id: write_load(hours, store_path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def sales_stream_hourly_units(
    spark: SparkSession, source: str, root: str, lateness: str | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Run the hourly units stream until the landed files are consumed; returns the figures."""
    _run(stream_hourly_units(spark, source, f"{root}/store", f"{root}/checkpoint", lateness, max_files_per_trigger))
    return current_rows(spark, f"{root}/store", ["hour_start", "channel"])


HOURLY_UNITS_SQL = """
SELECT date_trunc('hour', timezone('UTC', sold_at)) AS hour_start, lower(trim(channel)) AS channel,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(units) AS BIGINT) AS units
FROM transactions GROUP BY 1, 2
"""
"""Reference SQL (DuckDB) of the hourly units, late sales included."""
