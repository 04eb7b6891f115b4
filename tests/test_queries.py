"""Each warehouse query against its DuckDB reference SQL at sf0.01."""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from tableflow.plans import feed_ops, hr, mart, products, sales

TABLES = ["departments", "staff", "employee_json_lines", "product_master", "buyers", "transactions"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_lists_of_products_hold_all_their_rows(spark, sf001, duck):
    def bags(rows):
        return {r[0]: [Counter(norm(x) for x in values) for values in r[1:]] for r in rows}

    prices = duck.execute("SELECT product_id, list(price) FROM product_master GROUP BY 1").fetchall()
    assert bags(products.product_prices_by_key(spark, sf001).collect()) == bags(prices)
    both = duck.execute("""
        SELECT coalesce(s.product_id, p.product_id), coalesce(ids, []), coalesce(prices, [])
        FROM (SELECT product_id, list(transaction_id) AS ids FROM transactions GROUP BY 1) s
        FULL JOIN (SELECT product_id, list(price) AS prices FROM product_master GROUP BY 1) p
          ON s.product_id IS NOT DISTINCT FROM p.product_id""").fetchall()
    assert bags(products.product_sales_cogroup(spark, sf001).collect()) == bags(both)
    chunks = products.product_sales_chunks(spark, sf001, 50).collect()
    assert max(len(r.transaction_ids) for r in chunks) == 50
    assert Counter((r.product_id, i) for r in chunks for i in r.transaction_ids) == Counter((k, i) for k, ids, _ in both for i in ids)


def test_buyers_hold_their_current_sales(spark, sf001, duck):
    rows = duck.execute(f"""
        SELECT b.customer_id, b.name, b.city, t.transaction_id, t.product_id, t.units, t.sold_at
        FROM buyers b JOIN ({sales.LATEST_TRANSACTION_VERSION_SQL}) t USING (customer_id)""").fetchall()
    got = sales.buyer_orders_nested_json(spark, sf001).collect()
    assert len(got) == len({r[0] for r in rows})
    found = [(r.customer_id, r.name, r.city, s.transaction_id, s.product_id, s.units, s.sold_at) for r in got for s in r.sales]
    assert Counter(tuple(map(norm, r)) for r in found) == Counter(tuple(map(norm, r)) for r in rows)


def test_names_change_case_as_python_has_it(spark, sf001, duck):
    names = duck.execute("SELECT emp_id, first_name, last_name FROM staff").fetchall()
    want = {i: (f and f.upper(), n and n.lower()) for i, f, n in names}
    assert {r[0]: tuple(r[1:]) for r in hr.staff_name_case(spark, sf001).collect()} == want


def test_sorted_outputs_keep_their_order(spark, sf001):
    units = [r.units for r in feed_ops.transactions_by_units_desc(spark, sf001).collect()]
    ranked = [u for u in units if u is not None]
    assert ranked == sorted(ranked, reverse=True) and all(u is None for u in units[len(ranked):])
    cities = [r.city for r in feed_ops.buyers_by_city_asc(spark, sf001).collect()]
    nulls = cities.count(None)
    assert all(c is None for c in cities[:nulls]) and cities[nulls:] == sorted(cities[nulls:])


def test_quantiles_within_rank_error(spark, sf001, duck):
    got = {r.channel: (r.p50, r.p95) for r in sales.approx_units_quantiles(spark, sf001).collect()}
    rows = duck.execute(
        "SELECT lower(trim(channel)), list(units ORDER BY units) FROM transactions WHERE units IS NOT NULL GROUP BY 1"
    ).fetchall()
    for channel, values in rows:
        n = len(values)
        for q, est in zip((0.5, 0.95), got[channel]):
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_sample_half_statistics(spark, sf001):
    df = feed_ops.sales_sample_half(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "transactions.parquet")).count()
    n = df.count()
    assert abs(n - total / 2) <= 4 * (total * 0.25) ** 0.5
    a = feed_ops.sales_sample_half(spark, sf001, seed=3, repeatable=True)
    b = feed_ops.sales_sample_half(spark, sf001, seed=3, repeatable=True)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_incremental_load_resumes(spark, sf001, scratch):
    from tableflow import catalog

    t = catalog.table(spark, sf001, "transactions")
    p = catalog.table(spark, sf001, "product_master")
    b = catalog.table(spark, sf001, "buyers")
    path = os.path.join(scratch, "store")
    batches = sorted(r[0] for r in t.select("batch_no").distinct().collect())
    assert sales.load_pending_batches(spark, t, p, b, path, max_batches=5) == batches[:5]
    assert sales.load_pending_batches(spark, t, p, b, path, max_batches=1) == batches[5:6]
    assert sales.load_pending_batches(spark, t, p, b, path) == batches[6:]
    assert sales.load_pending_batches(spark, t, p, b, path) == []
    whole = sales.sales_store_upsert(spark, sf001)
    assert Counter(map(tuple, sales.sales_store(spark, path).collect())) == Counter(
        map(tuple, whole.collect())
    )


def test_rows_that_reach_a_pending_batch_before_a_restart_are_loaded(spark, sf001, scratch):
    from tableflow import catalog

    t, p, b = (catalog.table(spark, sf001, n) for n in ("transactions", "product_master", "buyers"))
    path = os.path.join(scratch, "store")
    few = t.filter("batch_no < 4")
    sales.load_pending_batches(spark, few.filter("transaction_id % 2 = 0"), p, b, path, max_batches=2)
    last = sales.load_pending_batches(spark, few, p, b, path)[-1]
    want = {r[0] for r in few.filter(f"batch_no = {last}").join(b, "customer_id").join(p, "product_id").select("transaction_id").collect()}
    assert want and want <= {r.transaction_id for r in sales.sales_store(spark, path).collect()}


def test_a_second_corrected_feed_changes_the_store(spark, sf001, scratch, tmp_path):
    from pyspark.sql import functions as F

    from tableflow import catalog

    path = os.path.join(scratch, "store")
    before = sales.sales_store_upsert(spark, sf001, path).agg(F.sum("units")).first()[0]
    for name in ("product_master", "buyers"):
        catalog.table(spark, sf001, name).write.parquet(str(tmp_path / "next" / f"{name}.parquet"))
    t = catalog.table(spark, sf001, "transactions").withColumn("units", F.col("units") * 2)
    t = t.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 90 days"))
    t.write.parquet(str(tmp_path / "next" / "transactions.parquet"))
    after = sales.sales_store_upsert(spark, str(tmp_path / "next"), path).agg(F.sum("units")).first()[0]
    assert after == 2 * before


def test_a_correction_wins_over_older_rows_of_the_enriched_feed(spark, sf001, scratch):
    from tableflow.sinks.loads import current_rows

    path = os.path.join(scratch, "SalesCFamily")
    sales.sales_enrichment_typed(spark, sf001, path)
    stored = current_rows(spark, path, [sales.SALE_KEY], "loaded_at").select("transaction_id", "loaded_at")
    latest = sales.enrich_sales(*sales._tables(spark, sf001), ["loaded_at"]).groupBy("transaction_id").agg({"loaded_at": "max"})
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, latest.collect()))


def test_a_delivery_refuses_a_used_folder(tmp_path):
    from tableflow.sinks.delivery import LineFolderWriter

    (tmp_path / "part-00000.json").write_text("{}")
    with pytest.raises(FileExistsError):
        LineFolderWriter(str(tmp_path))


SALTED = [
    (sales.sales_enrichment_typed, sales.ENRICHED_SALES_SQL),
    (sales.sales_enrichment_text, sales.ENRICHED_SALES_TEXT_SQL),
    (sales.sales_store_upsert, sales.SALES_STORE_SQL),
    (sales.revenue_by_city_category_job, sales.REVENUE_BY_CITY_CATEGORY_SQL),
    (sales.customer_sales_summary_job, sales.CUSTOMER_SALES_SUMMARY_SQL),
    (sales.sales_quarantine_unmatched, sales.UNMATCHED_SALES_SQL),
    (feed_ops.customer_units_total_window, feed_ops.CUSTOMER_UNITS_TOTAL_SQL),
    (feed_ops.sales_with_optional_buyer, feed_ops.SALES_WITH_OPTIONAL_BUYER_SQL),
    (feed_ops.buyers_with_optional_sales, feed_ops.BUYERS_WITH_OPTIONAL_SALES_SQL),
    (products.product_sale_pairs, products.PRODUCT_SALE_PAIRS_SQL),
    (hr.duplicate_email_staff, hr.DUPLICATE_EMAIL_STAFF_SQL),
    (mart.sales_mart_load, mart.SALES_MART_SQL),
]


@pytest.mark.parametrize("job,sql", SALTED, ids=[c[0].__name__ for c in SALTED])
def test_salted_plans_match_reference_sql(spark, sf001, duck, job, sql, monkeypatch):
    """The same jobs with the salted join plans they use on large inputs."""
    from tableflow.operators import joins

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, sf001).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck.execute(sql).fetchall())
    assert got == want


def test_text_enrichment_stores_the_load_time_as_a_timestamp(spark, scratch):
    # Made-up sale, product and buyer.
    tables = {
        "transactions": "SELECT 1L AS transaction_id, 10L AS product_id, 100L AS customer_id, 2 AS units, timestamp_seconds(5) AS loaded_at",
        "product_master": "SELECT 10L AS product_id, 'P' AS name, 2.5D AS price",
        "buyers": "SELECT 100L AS customer_id, 'B' AS name",
    }
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{scratch}/{name}.parquet")
    rows = sales.sales_enrichment_text(spark, scratch, f"{scratch}/store").collect()
    assert [tuple(r) for r in rows] == [("1", "10", "P", "B", 5.0)]
    assert dict(spark.read.parquet(f"{scratch}/store").dtypes)["loaded_at"] == "timestamp"
