"""Sinks: partitioned fact folder, stored star tables, checked appends and catalog listing."""

import os

from pyspark.sql import functions as F
from orderlake.plans import quality_queries, star_queries
from orderlake.sources import catalog
from tests.oracle import norm_rows


def test_partitioned_fact_rewrites_only_its_partitions(spark, small_dir, scratch):
    out = os.path.join(scratch, "fact")
    fact = star_queries.build_orderline_fact(spark, small_dir)
    # An unrelated partition written earlier must survive the run.
    stray = fact.limit(3).withColumn("year", F.lit(1900)).withColumn("month", F.lit(1))
    stray.write.partitionBy("year", "month").parquet(out)
    first = star_queries.write_fact_partitioned(spark, small_dir, out)
    assert first.filter("year = 1900").count() == 3
    assert first.filter("year IS NULL OR year <> 1900").count() == fact.count()
    again = star_queries.write_fact_partitioned(spark, small_dir, out)
    assert again.count() == fact.count() + 3
    assert again.columns == fact.columns + ["year", "month"]
    nulls = again.filter(F.col("orderdate").isNull())
    assert nulls.filter(F.col("year").isNotNull()).count() == 0


def test_store_star_schema(spark, small_dir, scratch):
    report = star_queries.store_star_schema(spark, small_dir, "analytics_t",
                                            os.path.join(scratch, "analytics_t.db"))
    tables = {r["tableName"] for r in catalog.list_tables(spark, "analytics_t").collect()}
    assert tables == {"customer_dim", "order_dim", "product_dim", "orderline_fact",
                      "productivity", "salesprice"}
    cube = spark.table("analytics_t.productivity")
    assert cube.agg(F.sum("howmany")).first()[0] == spark.table("analytics_t.orderline_fact").count()
    rules = {r["rule"] for r in report.collect()}
    assert rules <= {"duplicate_fact_key", "null_customer", "missing_customer", "missing_order",
                     "missing_product", "customer_dim_key", "order_dim_key", "product_dim_key"}
    assert "customer_dim_key" not in rules and "order_dim_key" not in rules


def test_checked_append_refuses_whole_batch(spark, small_dir, scratch):
    violations = quality_queries.run_checked_append_orders(
        spark, small_dir, "orders_t", os.path.join(scratch, "orders_t.db"))
    assert violations.count() > 0
    assert spark.table("orders_t.orders_raw").count() == 0


def test_describe_model_lists_declared_columns(spark, small_dir, scratch):
    cols = quality_queries.describe_model(spark, small_dir, "model_t",
                                          os.path.join(scratch, "model_t.db"))
    rows = {(r["table_name"], r["column_name"]): (r["position"], r["data_type"])
            for r in cols.collect()}
    assert rows[("orders", "freight")] == (8, "decimal(12,2)")
    assert rows[("employees", "photo")] == (15, "binary")
    assert rows[("order_details", "discount")] == (5, "decimal(12,2)")
    assert len(rows) == 11 + 18 + 10 + 9 + 5
    assert spark.table("model_t.customers").count() > 0


def test_stored_cube_refresh_rewrites_only_touched_partitions(spark, odd_dir, scratch):
    cube_dir, staging = os.path.join(scratch, "cube"), os.path.join(scratch, "staging")
    star_queries.store_activity_cube(spark, odd_dir, cube_dir, cutoff="2024-07-01 00:00:00")

    def months():
        return {os.path.relpath(root, cube_dir): sorted(f for f in files if f.endswith(".parquet"))
                for root, _, files in os.walk(cube_dir) if "month=" in root}

    before = months()
    refreshed = star_queries.refresh_stored_cube(spark, odd_dir, cube_dir, staging)
    full = star_queries.build_activity_cube(spark, odd_dir)
    assert norm_rows(refreshed.collect()) == norm_rows(full.collect())
    after = months()
    kept = [m for m in before if before[m] == after[m]]
    assert kept and len(kept) < len(after)
    # A second refresh with no newer versions changes nothing.
    star_queries.refresh_stored_cube(spark, odd_dir, cube_dir, staging)
    assert months() == after


def _orders_folder(spark, folder, versions):
    """A made-up order with one line, exported once per (date, export time)."""
    import datetime

    from orderlake.model import RAW_SCHEMAS
    rows = [(1, "A", 1, datetime.date.fromisoformat(day), None, None, 1, 1.0,
             datetime.datetime.fromisoformat(at)) for day, at in versions]
    spark.createDataFrame(rows, RAW_SCHEMAS["order_headers"]).write.parquet(f"{folder}/order_headers.parquet")
    spark.createDataFrame([(1, 7, 2.0, 3, 0.0)], RAW_SCHEMAS["order_details"]).write.parquet(
        f"{folder}/order_details.parquet")
    return folder


def test_refresh_empties_a_month_and_finishes_a_stopped_run(spark, scratch, monkeypatch):
    first, moved = ("2024-01-05", "2024-01-06 00:00:00"), ("2024-02-05", "2024-03-01 00:00:00")
    moved_on = ("2024-04-05", "2024-05-01 00:00:00")
    cube_dir = f"{scratch}/cube"
    star_queries.store_activity_cube(spark, _orders_folder(spark, f"{scratch}/a", [first]), cube_dir)
    second = _orders_folder(spark, f"{scratch}/b", [first, moved])
    # The run stops after the changed months are staged and before they replace the old ones.
    with monkeypatch.context() as patch:
        apply = star_queries._apply_staged
        calls = iter([apply, None])
        patch.setattr(star_queries, "_apply_staged", lambda *a: (next(calls) or (lambda *a: None))(*a))
        star_queries.refresh_stored_cube(spark, second, cube_dir, f"{scratch}/stages")
    assert [r["month"] for r in star_queries.stored_cube(spark, cube_dir).collect()] == [1]
    third = _orders_folder(spark, f"{scratch}/c", [first, moved, moved_on])
    cube = star_queries.refresh_stored_cube(spark, third, cube_dir, f"{scratch}/stages")
    assert [tuple(r) for r in cube.collect()] == [(2024, 4, "A", 7, 1)]


def test_load_model_twice_changes_nothing(spark, small_dir, scratch):
    where = os.path.join(scratch, "twice.db")
    quality_queries.load_model(spark, small_dir, "twice_t", where)
    counts = {t: spark.table(f"twice_t.{t}").count()
              for t in ["customers", "employees", "products", "orders", "order_details"]}
    quality_queries.load_model(spark, small_dir, "twice_t", where)
    again = {t: spark.table(f"twice_t.{t}").count() for t in counts}
    assert again == counts
    rules = {r["rule"] for r in spark.table("twice_t.customers_quarantine").collect()}
    assert "key_exists" in rules


def test_customer_changes_and_restock_jobs_write_versions(spark, small_dir, scratch):
    from orderlake.plans import sales_queries
    merged = quality_queries.run_customer_changes(spark, small_dir, os.path.join(scratch, "c"))
    assert merged.count() == quality_queries.apply_customer_changes(spark, small_dir).count()
    assert spark.read.parquet(os.path.join(scratch, "c", "customers_quarantine")).count() > 0
    products = sales_queries.run_restock_products(spark, small_dir, os.path.join(scratch, "p"))
    levels = {r["productid"]: r["unitsinstock"] for r in
              sales_queries.restock_products(spark, small_dir).collect()}
    assert {r["productid"]: r["unitsinstock"] for r in products.collect()} == levels


def test_create_table_as_refuses_existing_and_drop_tables(spark, scratch):
    import pytest
    catalog.create_namespace(spark, "cat_t", os.path.join(scratch, "cat_t.db"))
    df = spark.createDataFrame([(1, "a")], "k BIGINT, v STRING")
    catalog.create_table_as(df, "cat_t.snap")
    with pytest.raises(Exception):
        catalog.create_table_as(df, "cat_t.snap")
    catalog.store_table(df.union(df), "cat_t.other")
    names = {r["tableName"] for r in catalog.list_tables(spark, "cat_t").collect()}
    assert names == {"snap", "other"}
    catalog.drop_tables(spark, ["cat_t.snap", "cat_t.other", "cat_t.absent"])
    assert catalog.list_tables(spark, "cat_t").count() == 0
