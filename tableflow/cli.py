"""Command-line runner for the warehouse jobs.

    spark-submit -m tableflow JOB --warehouse PATH --out PATH [--format parquet]
    spark-submit -m tableflow staff_segment_export --url jdbc:... --out PATH --segment "over_30=age>30"
    python -m tableflow --list

Most jobs read a warehouse folder (one Parquet directory per table) and write
their result to ``--out``.  ``staff_segment_export`` reads a database table and
writes one CSV folder per ``--segment NAME=CONDITION``, the condition being SQL.
Other jobs over databases or landing folders are run from Python.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableflow.plans import feed_ops, feeds, hr, mart, products, sales, staff_sync

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sales_enrichment": sales.sales_enrichment_typed,
    "sales_store": sales.sales_store_upsert,
    "sales_incremental": sales.sales_incremental_restart,
    "sales_quarantine": sales.sales_quarantine_unmatched,
    "latest_sales": sales.latest_transaction_version,
    "latest_products": sales.product_latest_price,
    "revenue_by_city_category": sales.revenue_by_city_category_job,
    "top_products_by_revenue": sales.top_products_by_revenue_job,
    "daily_sales_by_channel": sales.daily_sales_by_channel_job,
    "customer_sales_summary": sales.customer_sales_summary_job,
    "buyer_orders": sales.buyer_orders_nested_json,
    "heavy_hitter_products": sales.heavy_hitter_products,
    "units_quantiles": sales.approx_units_quantiles,
    "distinct_buyers_per_product": sales.approx_distinct_buyers_per_product,
    "top_products": sales.approx_top_products,
    "dedup_sales": sales.transactions_dedup_exact,
    "sale_corrections": sales.sale_corrections_job,
    "late_arrivals": sales.late_arrivals_job,
    "sales_mart": mart.sales_mart_load,
    "next_purchases": mart.product_next_purchase,
    "retention_cohorts": mart.buyer_retention_cohorts,
    "employee_feed_history": staff_sync.employee_feed_history,
    "customer_running_units": feed_ops.customer_running_units,
    "channel_units_pivot": products.product_channel_units_pivot,
    "product_sales_cogroup": products.product_sales_cogroup,
    "department_salary_summary": hr.department_salary_summary,
    "department_position_headcount": hr.department_position_headcount,
    "duplicate_email_staff": hr.duplicate_email_staff,
    "employee_feed_quarantine": feeds.employee_feed_quarantine,
}


SEGMENT_EXPORT = "staff_segment_export"


def _segment(text: str) -> tuple[str, str]:
    name, equals, condition = text.partition("=")
    if not equals or not condition.strip():
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=CONDITION")
    return name.strip(), condition


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tableflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted([*JOBS, SEGMENT_EXPORT]))
    parser.add_argument("--warehouse", help="folder with one Parquet directory per table")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--url", help="JDBC address of the staff database")
    parser.add_argument("--table", default="staff", help="database table to export from")
    parser.add_argument("--driver", help="class of the JDBC driver")
    parser.add_argument("--segment", type=_segment, action="append", metavar="NAME=CONDITION", help="may be given several times")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, SEGMENT_EXPORT])))
        return 0
    if args.job == SEGMENT_EXPORT:
        if not args.url or not args.out:
            parser.error("--url and --out are required")
        spark = SparkSession.builder.appName(f"tableflow-{args.job}").getOrCreate()
        properties = {"driver": args.driver} if args.driver else {}
        segments = dict(args.segment) if args.segment else None
        staff_sync.staff_segment_export(spark, args.url, args.out, segments, args.table, properties=properties)
        return 0
    if not args.warehouse or not args.out:
        parser.error("--warehouse and --out are required")
    spark = SparkSession.builder.appName(f"tableflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.warehouse)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0
