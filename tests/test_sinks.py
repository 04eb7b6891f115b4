"""Sinks, keyed tables and table layout."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tableflow.sinks import loads
from tableflow.sinks.delivery import LineFolderWriter, deliver_rows


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def data_files(path):
    return [f for f in glob.glob(os.path.join(path, "part-*")) if not f.endswith(".crc")]


def test_the_latest_version_counts_however_loads_come(spark, scratch):
    path, schema = os.path.join(scratch, "store"), "k int, v int, x string"
    assert loads.loads(spark, path) == []
    assert loads.write_load(spark.createDataFrame([(1, 2, "new"), (2, 1, "a")], schema), path) == 1
    assert loads.write_load(spark.createDataFrame([(1, 1, "older"), (2, 1, "b"), (3, 1, "c")], schema), path) == 2
    want = Counter({(1, 2, "new"): 1, (2, 1, "b"): 1, (3, 1, "c"): 1})
    assert bag(loads.current_rows(spark, path, ["k"], "v")) == want
    loads.write_load(spark.createDataFrame([(1, 1, "older"), (2, 1, "b"), (3, 1, "c")], schema), path, 2)  # once more
    assert bag(loads.current_rows(spark, path, ["k"], "v")) == want
    assert bag(loads.read_loads(spark, path, 1).drop("load")) == Counter({(1, 2, "new"): 1, (2, 1, "a"): 1})


def test_an_unfinished_load_does_not_count(spark, scratch):
    path = os.path.join(scratch, "store")
    for k in (1, 2):
        loads.write_load(spark.createDataFrame([(k,)], "k int"), path)
    os.remove(os.path.join(path, "load=2", "_SUCCESS"))
    assert loads.loads(spark, path) == [1]
    assert bag(loads.current_rows(spark, path, ["k"])) == Counter({(1,): 1})


def test_delivery_exactly_once(spark, scratch):
    df = spark.range(1000).repartition(7).withColumn("s", F.col("id").cast("string"))
    folder = os.path.join(scratch, "delivered")
    deliver_rows(df.select(F.to_json(F.struct("*"))), LineFolderWriter(folder))
    assert len(glob.glob(os.path.join(folder, "part-*.json"))) == 7
    assert bag(spark.read.schema(df.schema).json(folder)) == bag(df)


def test_newer_unmatched_version_removes_older_sale(spark, scratch):
    import datetime as dt

    from tableflow.plans import sales

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    schema = "transaction_id bigint, product_id bigint, customer_id bigint, units int, channel string, sold_at timestamp, loaded_at timestamp, batch_no int"
    # Made-up sales: sale 1 is corrected to an unknown product, sale 2 only has an old version.
    feed = spark.createDataFrame(
        [(1, 10, 100, 2, "web", t0, t0, 0), (1, 99, 100, 3, "web", t0, t1, 1), (2, 10, 100, 1, "web", t0, t0, 0)], schema
    )
    products = spark.createDataFrame([(10, "P", 2.5, None, None, t0)], "product_id bigint, name string, price double, category string, tags array<string>, updated_at timestamp")
    buyers = spark.createDataFrame([(100, "B", None, None)], "customer_id bigint, name string, address string, city string")
    want = Counter({(2, 10, 100, "P", "B", 1, 2.5, t0): 1})
    for name, batches in (("whole", [(0, 1)]), ("steps", [(1,), (0,)])):  # later batch first: an older version must not win
        path = os.path.join(scratch, name)
        for some in batches:
            loads.write_load(sales.store_rows(feed.filter(F.col("batch_no").isin(*some)), products, buyers), path)
        assert bag(sales.sales_store(spark, path)) == want
