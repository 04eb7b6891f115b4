"""Physical plan properties that matter at scale."""

from tableflow import catalog
from tableflow.plans import feed_ops, hr, sales
from tableflow.sinks import loads


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf001):
    staff = catalog.table(spark, sf001, "staff")
    p = plan(hr.older_than(staff.select("emp_id", "age"), 30, "age"))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,30)]" in p
    assert "ReadSchema: struct<emp_id:bigint,age:int>" in p


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    p = plan(feed_ops.sales_count_by_product(spark, sf001))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p


def test_enrichment_has_no_python_stage(spark, sf001):
    t, pr, b = (catalog.table(spark, sf001, n) for n in ("transactions", "product_master", "buyers"))
    p = plan(sales.enrich_sales(t, pr, b))
    assert "Python" not in p and "ArrowEval" not in p


def test_latest_version_limits_before_shuffle(spark, sf001):
    t = catalog.table(spark, sf001, "transactions")
    p = plan(sales.latest_transactions(t))
    assert "WindowGroupLimit" in p


def test_top_k_is_take_ordered(spark, sf001):
    p = plan(feed_ops.top_units_sales(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_salted_plan_shape(spark, sf001):
    """The hot-key list is broadcast and each join runs on (key, salt),
    whatever the size of the feed."""
    t, pr, b = (catalog.table(spark, sf001, n) for n in ("transactions", "product_master", "buyers"))
    p = plan(sales.enrich_sales(t, pr, b))
    assert "__salt" in p and "BroadcastExchange" in p and "Generate explode" in p


def test_corrections_are_grouped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sales, "ROWS_PER_PART", 10)
    feed = spark.range(100).selectExpr("id AS transaction_id", "timestamp_seconds(id) AS loaded_at", "1 AS units")
    p = plan(sales.sale_corrections(feed))
    assert p.count("Exchange hashpartitioning") == 1 and ", 11), REPARTITION_BY_NUM" in p


def test_store_rows_carry_only_the_columns_they_use(spark, scratch):
    feed = "id AS transaction_id, id AS product_id, id AS customer_id, 1 AS units, 'web' AS channel, timestamp_seconds(id) AS loaded_at"
    spark.range(10).selectExpr(*feed.split(", ")).write.parquet(f"{scratch}/feed")
    products = spark.range(10).selectExpr("id AS product_id", "'P' AS name", "2.5D AS price")
    buyers = spark.range(10).selectExpr("id AS customer_id", "'B' AS name")
    t = spark.read.parquet(f"{scratch}/feed")
    assert "channel" not in plan(sales.store_rows(sales.latest_transactions(t), products, buyers, hot_source=t))


def shuffled(node, column):
    """The rows with ``column`` that a plan, after it ran, has shuffled."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled(node.executedPlan(), column)
    if node.nodeName().endswith("QueryStage"):
        return shuffled(node.plan(), column)
    here = node.nodeName() == "Exchange" and f"{column}#" in node.output().mkString(" ")
    kids = node.children()
    below = sum(shuffled(kids.apply(i), column) for i in range(kids.size()))
    return below + (node.metrics().apply("shuffleRecordsWritten").value() if here else 0)


def test_a_keyed_table_shuffles_whole_rows_only_for_keys_stored_again(spark, scratch):
    loads.write_load(spark.range(1000).selectExpr("id", "1 AS v", "'old' AS title"), scratch)
    loads.write_load(spark.range(500, 510).selectExpr("id", "2 AS v", "'new' AS title"), scratch)
    df = loads.current_rows(spark, scratch, ["id"], "v")
    found = df.collect()
    assert len(found) == 1000 and sorted(r.id for r in found if r.title == "new") == list(range(500, 510))
    assert shuffled(df._jdf.queryExecution().executedPlan(), "title") == 20
