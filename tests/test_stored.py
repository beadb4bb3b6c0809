"""Jobs that store their result return the rows of the plain query, and a rerun changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans import stored_model, stored_star
from orderlake.sources.catalog import folder_namespace
from orderlake.sources.raw import RawTables
from tests.oracle import norm_rows

#: Job, reference SQL and the stored table ({} stands for the input folder's own namespace).
JOBS = [
    (stored_star.store_customer_dim, "build_customer_dim", "analytics.customer_dim"),
    (stored_star.store_order_dim, "build_order_dim", "analytics.order_dim"),
    (stored_star.store_product_dim, "build_product_dim", "analytics.product_dim"),
    (stored_star.store_orderline_fact, "build_orderline_fact", "analytics.orderline_fact"),
    (stored_star.store_activity_cube, "build_activity_cube", "analytics.productivity"),
    (stored_star.store_price_cube, "build_price_cube", "analytics.salesprice"),
    (stored_star.busiest_months, "busiest_months", "analytics.productivity"),
    (stored_star.top_month_clients, "top_month_clients", "analytics.productivity"),
    (stored_star.lines_per_year_and_product, "activity_rollup_year_product", "analytics.productivity"),
    (stored_star.refreshed_activity_cube, "refresh_activity_cube", None),
    (stored_model.load_customers, "ingest_customers", "retail.customers"),
    (stored_model.load_employees, "ingest_employees", "retail.employees"),
    (stored_model.load_products, "ingest_products", "retail.products"),
    (stored_model.load_order_headers, "ingest_order_headers", "retail.orders"),
    (stored_model.load_order_details, "ingest_order_details", "retail.order_details"),
    (stored_model.append_order_batch, "checked_append_orders", "order_batches.orders_raw"),
    (stored_model.store_integrity_report, "integrity_report", "retail.integrity_report"),
    (stored_model.record_sales_unchecked, "process_sales_unchecked", "unchecked_sales.sale_outcomes"),
    (stored_model.record_sales_guarded, "process_sales_guarded", "guarded_sales.sale_outcomes"),
    (stored_model.record_sales_with_restocks, "process_sales_with_restocks", "restocked_sales.sale_outcomes"),
    (stored_model.store_restocked_products, "restock_products", "restocked.product_stock"),
]


def test_cube_readers_keep_folders_apart(spark, odd_dir, small_dir):
    one, two, again = (norm_rows(stored_star.lines_per_year_and_product(spark, d).collect())
                       for d in (odd_dir, small_dir, odd_dir))
    assert one == again != two


def test_earlier_results_stay_readable(spark, odd_dir, small_dir):
    first = stored_star.store_activity_cube(spark, odd_dir)
    total = first.agg(F.sum("howmany")).first()[0]
    second = stored_star.store_activity_cube(spark, small_dir)
    assert first.agg(F.sum("howmany")).first()[0] == total != second.agg(F.sum("howmany")).first()[0]


def test_new_files_lead_to_a_new_cube(spark, small_dir, scratch):
    raw = RawTables(spark, small_dir)
    raw.order_headers.write.parquet(f"{scratch}/order_headers.parquet")
    raw.order_details.filter("orderid % 2 = 0").write.parquet(f"{scratch}/order_details.parquet")
    half = stored_star.lines_per_year_and_product(spark, scratch).agg(F.sum("sum")).first()[0]
    raw.order_details.filter("orderid % 2 = 1").write.mode("append").parquet(f"{scratch}/order_details.parquet")
    whole = stored_star.lines_per_year_and_product(spark, scratch).agg(F.sum("sum")).first()[0]
    assert half < whole == stored_star.lines_per_year_and_product(spark, small_dir).agg(F.sum("sum")).first()[0]


def test_sales_reach_the_orders_once(spark, small_dir):
    for _ in range(2):
        orders = stored_model.post_sales(spark, small_dir)
        accepted = spark.table(f"{folder_namespace('posted', small_dir)}.sale_outcomes").filter("status = 'accepted'")
        loaded = stored_model.load_order_headers(spark, small_dir)
        assert orders.count() == loaded.count() + accepted.count()
        assert orders.select("orderid").distinct().count() == orders.count()
        sold = orders.join(accepted.select("orderid"), "orderid", "left_semi")
        assert sold.filter("lines <> 1 or orderdate <> date'2020-11-09'").count() == 0
    store = folder_namespace("guarded_sales", small_dir)
    for _ in range(2):
        outcomes = stored_model.record_sales_guarded(spark, small_dir)
        assert spark.table(f"{store}.order_details").count() == outcomes.filter("status = 'accepted'").count()


def test_whole_model_adds_one_line_per_sale_in_its_month(spark, small_dir):
    cube = stored_model.run_whole_model(spark, small_dir)
    database = folder_namespace("whole_model", small_dir)
    accepted = spark.table(f"{database}.sale_outcomes").filter("status = 'accepted'").count()
    loaded = stored_model.load_order_details(spark, small_dir).join(
        stored_model.load_order_headers(spark, small_dir), "orderid")
    plain = loaded.groupBy(F.year("orderdate"), F.month("orderdate")).count().collect()
    total = {(y, m): n for y, m, n in plain}
    total[2020, 11] = total.get((2020, 11), 0) + accepted
    assert {(r[0], r[1]): r[2] for r in cube.groupBy("year", "month").agg(F.sum("howmany")).collect()} == total
