"""Streaming jobs: results after a stop and restart on the same checkpoint."""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from tableflow import catalog
from tableflow.plans import hr, sales
from tableflow.streaming import feeds as feed_streams
from tableflow.streaming import sales as sales_streams

TABLES = ["employee_json_lines", "product_master", "buyers", "transactions"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def land_feed(spark, sf, folder, lo, hi, chunks=3):
    """Append feed rows with lo <= batch_no < hi as ``chunks`` files, oldest first."""
    t = catalog.table(spark, sf, "transactions")
    width = max(1, (hi - lo + chunks - 1) // chunks)
    for start in range(lo, hi, width):
        part = t.filter((F.col("batch_no") >= start) & (F.col("batch_no") < min(hi, start + width)))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_enrichment_stream_restart(spark, sf, duck, tmp_path):
    root, landing = str(tmp_path), str(tmp_path / "landing")
    t = catalog.table(spark, sf, "transactions")
    lo, hi = t.agg(F.min("batch_no"), F.max("batch_no")).first()
    mid = (lo + hi) // 2
    p, b = catalog.table(spark, sf, "product_master"), catalog.table(spark, sf, "buyers")
    land_feed(spark, sf, landing, lo, mid)
    first = sales_streams.sales_stream_enrichment(spark, landing, p, b, root)
    assert first.count() > 0
    land_feed(spark, sf, landing, mid, hi + 1)
    final = sales_streams.sales_stream_enrichment(spark, landing, p, b, root)
    assert bag(final.collect()) == bag(duck.execute(sales.SALES_STORE_SQL).fetchall())


def test_dedup_and_hourly_streams_restart(spark, sf, duck, tmp_path):
    landing = str(tmp_path / "landing")
    t = catalog.table(spark, sf, "transactions")
    lo, hi = t.agg(F.min("batch_no"), F.max("batch_no")).first()
    mid = (lo + hi) // 2
    land_feed(spark, sf, landing, mid, hi + 1)
    sales_streams.sales_stream_dedup(spark, landing, str(tmp_path / "dedup"))
    sales_streams.sales_stream_hourly_units(spark, landing, str(tmp_path / "hourly"))
    land_feed(spark, sf, landing, lo, mid)  # the older half lands last
    dedup = sales_streams.sales_stream_dedup(spark, landing, str(tmp_path / "dedup"))
    hourly = sales_streams.sales_stream_hourly_units(spark, landing, str(tmp_path / "hourly"))
    assert bag(dedup.collect()) == bag(duck.execute(sales.DISTINCT_TRANSACTIONS_SQL).fetchall())
    assert bag(hourly.collect()) == bag(duck.execute(sales_streams.HOURLY_UNITS_SQL).fetchall())


def test_employee_file_stream_restart(spark, sf, duck, tmp_path):
    lines = catalog.table(spark, sf, "employee_json_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing = str(tmp_path / "landing")

    def land(subset):
        (
            lines.filter(F.col("file_name").isin(subset))
            .repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .select("line", "file_name")
            .write.mode("append")
            .partitionBy("file_name")
            .text(landing)
        )

    land(names[: max(1, len(names) // 2)])
    feed_streams.employee_feed_stream_import(spark, landing, str(tmp_path / "out"))
    land(names[max(1, len(names) // 2):])
    final = feed_streams.employee_feed_stream_import(spark, landing, str(tmp_path / "out"))
    assert bag(final.collect()) == bag(duck.execute(hr.EMPLOYEES_OVER_30_SQL).fetchall())


def test_small_and_repeated_micro_batches_keep_results(spark, sf, duck, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    lo, hi = catalog.table(spark, sf, "transactions").agg(F.min("batch_no"), F.max("batch_no")).first()
    land_feed(spark, sf, landing, lo, hi + 1, chunks=3)
    p, b = catalog.table(spark, sf, "product_master"), catalog.table(spark, sf, "buyers")
    for checkpoint in ("first", "lost"):  # with a new checkpoint all files are read again
        sales_streams.stream_sales_into_store(spark, landing, p, b, store, str(tmp_path / checkpoint), 1).awaitTermination()
    assert bag(sales.sales_store(spark, store).collect()) == bag(duck.execute(sales.SALES_STORE_SQL).fetchall())


@pytest.mark.parametrize("chunks", [2, 5])
def test_late_cutoff_depends_on_the_sale_alone(spark, sf, duck, tmp_path, chunks):
    landing = str(tmp_path / "landing")
    lo, hi = catalog.table(spark, sf, "transactions").agg(F.min("batch_no"), F.max("batch_no")).first()
    land_feed(spark, sf, landing, lo, hi + 1, chunks=chunks)
    cut = sales_streams.sales_stream_hourly_units(spark, landing, str(tmp_path / "cut"), lateness="1 day")
    in_time = "FROM transactions WHERE loaded_at <= sold_at + INTERVAL 1 DAY"
    want = duck.execute(sales_streams.HOURLY_UNITS_SQL.replace("FROM transactions", in_time)).fetchall()
    assert bag(cut.collect()) == bag(want) != bag(duck.execute(sales_streams.HOURLY_UNITS_SQL).fetchall())
