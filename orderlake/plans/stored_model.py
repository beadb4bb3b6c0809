"""Typed tables that are loaded, changed and posted to, each job in a namespace of its input folder.

A job returns the table that it wrote.  Repeating it over the same folder leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import line_value, money, sum_or_zero
from orderlake.model import TYPED_SCHEMAS
from orderlake.operators import corrections, ingest, reports, sales, star
from orderlake.operators.changes import apply_customer_changes, update_relative
from orderlake.plans import quality_queries, sales_queries, star_queries
from orderlake.plans.stored_star import NAMESPACE
from orderlake.session import cut_lineage
from orderlake.sources.catalog import (
    create_typed_table,
    folder_namespace,
    insert_named,
    open_namespace,
    store_table,
)
from orderlake.sources.raw import RawTables


def _namespace(spark: SparkSession, purpose: str, base_dir: str) -> str:
    return open_namespace(spark, folder_namespace(purpose, base_dir))


# --- Loading -----------------------------------------------------------------

def _loaded(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return quality_queries.load_table(spark, base_dir, _namespace(spark, "retail", base_dir), table)


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the customer file; rejects go to `customers_quarantine` with their rule."""
    return _loaded(spark, base_dir, "customers")


def load_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the staff file; rejects go to `employees_quarantine` with their rule."""
    return _loaded(spark, base_dir, "employees")


def load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the catalog; rejects go to `products_quarantine` with their rule."""
    return _loaded(spark, base_dir, "products")


def load_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the latest order versions; rejects go to `orders_quarantine` with their rule."""
    return _loaded(spark, base_dir, "orders")


def load_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the order lines; rejects go to `order_details_quarantine` with their rule."""
    return _loaded(spark, base_dir, "order_details")


def append_order_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append all order headers to an empty table as one unit, or refuse them; returns the violations."""
    database = _namespace(spark, "order_batches", base_dir)
    raw = RawTables(spark, base_dir)
    store_table(raw.order_headers.limit(0), f"{database}.orders_raw")
    return quality_queries.run_checked_append_orders(spark, base_dir, database).select("orderid", "rule", "rows")


def store_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the declared rules, stored as `integrity_report`."""
    return quality_queries.run_integrity_report(
        spark, base_dir, f"{_namespace(spark, 'retail', base_dir)}.integrity_report")


def merge_customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the customers after the whole change feed; refused changes go to `refused_changes`."""
    database = _namespace(spark, "merged", base_dir)
    raw = RawTables(spark, base_dir)
    table, refused = apply_customer_changes(
        ingest.ingest_customers(raw.customers).accepted, raw.customer_changes, raw.order_headers)
    store_table(refused, f"{database}.refused_changes")
    return store_table(table, f"{database}.customers")


def load_order_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the order exports day by day into an empty orders table; returns the load log."""
    database = _namespace(spark, "exports", base_dir)
    create_typed_table(spark, database, "orders")
    insert_named(spark.createDataFrame([], TYPED_SCHEMAS["orders"]), f"{database}.orders", replace=True)
    raw = RawTables(spark, base_dir)
    return append_order_exports(raw.order_headers, raw.customers, raw.employees, database)


def append_order_exports(exports: DataFrame, customers: DataFrame, employees: DataFrame, database: str) -> DataFrame:
    """Add order exports to the stored orders, as if day after day were loaded, and return the load log.

    An order that is stored already never changes.  Refused and rejected rows go to `orders_quarantine`
    with their rule and how often each occurs, the log to `load_log`; both hold the latest run.
    """
    spark = exports.sparkSession
    create_typed_table(spark, database, "orders")
    stored = spark.table(f"{database}.orders").select("orderid")
    fates = store_table(ingest.order_export_fates(exports, customers, employees, stored), f"{database}.export_fates")
    log = store_table(ingest.export_log(fates), f"{database}.load_log")
    refused = fates.filter("rule is not null").withColumn("copies", F.col("copies") - F.col("appended")).drop("appended")
    store_table(refused, f"{database}.orders_quarantine")
    insert_named(fates.filter("appended = 1").withColumn("freight", money("freight")), f"{database}.orders")
    return log


# --- Recording sales ---------------------------------------------------------

def _record(spark: SparkSession, base_dir: str, database: str, outcomes: DataFrame,
            closing: DataFrame | None = None, loaded: bool = False) -> DataFrame:
    """Store the outcomes, then post the accepted sales and the catalog with its closing stock.

    Orders and lines follow from the stored outcomes alone.  They replace those of an earlier run, whose
    keys may have gone to other sales, or with `loaded` are added to tables that were just loaded whole.
    """
    outcomes = store_table(outcomes, f"{database}.sale_outcomes")
    closing = store_table(sales.closing_from_outcomes(outcomes) if closing is None else closing,
                          f"{database}.closing_stock")
    for table, rows in (("orders", sales.posted_orders(outcomes)),
                        ("order_details", sales.posted_lines(outcomes))):
        create_typed_table(spark, database, table)
        insert_named(rows, f"{database}.{table}", replace=not loaded)
    if loaded:
        products = cut_lineage(spark.table(f"{database}.products"))
        insert_named(sales.posted_products(products, closing), f"{database}.products", replace=True)
    else:
        store_table(sales.posted_products(RawTables(spark, base_dir).products, closing), f"{database}.products")
    return outcomes.select(*sales.OUTCOME_COLUMNS)


def record_sales_unchecked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record every valid request without a stock guard, and post the sales."""
    return _record(spark, base_dir, _namespace(spark, "unchecked_sales", base_dir),
                   sales_queries.unchecked(spark, base_dir))


def record_sales_guarded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record requests in order, refuse sales that would oversell, and post the others."""
    return _record(spark, base_dir, _namespace(spark, "guarded_sales", base_dir),
                   *sales_queries.guarded(spark, base_dir))


def record_sales_with_restocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """As `record_sales_guarded`, with stock resets applied between requests."""
    return _record(spark, base_dir, _namespace(spark, "restocked_sales", base_dir),
                   *sales_queries.guarded(spark, base_dir, with_restocks=True))


def store_restocked_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the catalog with its stock after every reset by name; returns the stock and number of resets."""
    database = _namespace(spark, "restocked", base_dir)
    stock = store_table(sales_queries.restock_products(spark, base_dir), f"{database}.product_stock")
    closing = stock.select("productid", F.col("unitsinstock").alias("closing_stock"))
    store_table(sales.posted_products(RawTables(spark, base_dir).products, closing), f"{database}.products")
    return stock


def _post_into_model(spark: SparkSession, base_dir: str, database: str, tables: tuple[str, ...]) -> None:
    """Load typed tables whole, then record all sale requests in them."""
    for table in tables:
        quality_queries.load_table(spark, base_dir, database, table, afresh=True)
    _record(spark, base_dir, database, *sales_queries.guarded(spark, base_dir, with_restocks=True), loaded=True)


def post_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored orders after all sale requests were recorded in them, with totals of their lines.

    Orders and lines are loaded whole before posting, so a repeated run posts no sale twice.
    """
    database = _namespace(spark, "posted", base_dir)
    _post_into_model(spark, base_dir, database, ("products", "orders", "order_details"))
    totals = spark.table(f"{database}.order_details").groupBy("orderid").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        sum_or_zero(line_value("unitprice", "quantity"), "decimal(23,2)").alias("value"))
    orders = spark.table(f"{database}.orders").drop("extracted_at")
    return orders.join(totals, "orderid", "left").select(
        *orders.columns, *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in
                           (("lines", "bigint"), ("units", "bigint"), ("value", "decimal(23,2)"))])


def run_whole_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the typed tables, record the sales in them, store the star and both cubes.

    Returns the stored activity cube.  Breaches of the star's keys and references are stored as
    `star_breaches`.
    """
    database = _namespace(spark, "whole_model", base_dir)
    _post_into_model(spark, base_dir, database, ("customers", "employees", "products", "orders", "order_details"))
    open_namespace(spark, NAMESPACE)
    orders, products = spark.table(f"{database}.orders"), spark.table(f"{database}.products")
    fact = spark.table(f"{database}.order_details").join(
        orders.select("orderid", "customerid", "orderdate"), "orderid")
    breaches = star_queries.store_star(
        spark, NAMESPACE, f"{base_dir} with recorded sales",
        star.customer_dim(spark.table(f"{database}.customers")),
        orders.select("orderid", "orderdate", F.col("shipvia").cast("bigint").alias("shipvia"), "freight"),
        star.product_dim(products), fact)
    store_table(breaches, f"{NAMESPACE}.star_breaches")
    return spark.table(f"{NAMESPACE}.productivity")


# --- Correcting what is stored -------------------------------------------------

def merge_repeated_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load customers and orders, then leave one account for each company name, with all its orders.

    Returns the accounts that stay, with what they took over.
    """
    database = _namespace(spark, "merged_accounts", base_dir)
    for table in ("customers", "orders"):
        quality_queries.load_table(spark, base_dir, database, table, afresh=True)
    return merge_accounts(spark, database)


def merge_accounts(spark: SparkSession, database: str) -> DataFrame:
    """Merge the stored accounts that share a company name; returns those that stay.

    Orders move before their old accounts go, so that every order has its customer at any time.
    """
    customers, orders = (spark.table(f"{database}.{t}") for t in ("customers", "orders"))
    accounts = store_table(corrections.company_accounts(customers), f"{database}.accounts")
    report = store_table(corrections.account_report(accounts, orders), f"{database}.account_report")
    insert_named(cut_lineage(corrections.moved_orders(orders, accounts)), f"{database}.orders", replace=True)
    merged = accounts.filter("customerid <> kept").select("customerid")
    insert_named(cut_lineage(customers.join(merged, "customerid", "left_anti")), f"{database}.customers", replace=True)
    return report.select("customerid", "companyname", "merged", "moved_orders", "orders")


def cancel_retried_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record all sale requests in freshly loaded tables, then cancel sales that a client asked for again.

    Returns the cancelled orders.
    """
    database = _namespace(spark, "cancelled", base_dir)
    _post_into_model(spark, base_dir, database, ("products", "orders", "order_details"))
    raw = RawTables(spark, base_dir)
    return cancel_repeats(raw.sale_requests, raw.restocks, raw.products, database)


def cancel_repeats(requests: DataFrame, restocks: DataFrame, products: DataFrame, database: str) -> DataFrame:
    """Remove stored orders that repeat a sale, with their lines, and give their units back to the stock.

    Units sold before the product's stock was last reset are in the reset level already.  A second call
    finds no order left to cancel.
    """
    spark = requests.sparkSession
    orders, lines, stored_products, outcomes, closing = (
        spark.table(f"{database}.{t}") for t in ("orders", "order_details", "products", "sale_outcomes", "closing_stock"))
    repeated = corrections.repeated_sales(outcomes, reports.retried_requests(requests))
    cancelled = cut_lineage(repeated.join(orders.select("orderid"), "orderid", "left_semi"))
    returned = cut_lineage(corrections.returned_stock(cancelled, restocks, products))
    stock = closing.join(returned, "productid", "left").select(
        "productid", (F.col("closing_stock") + F.coalesce("returned", F.lit(0))).alias("unitsinstock"))
    result = store_table(cancelled.join(stock, "productid", "left").select(
        "orderid", "seq", "kept_orderid", "productid", F.col("quantity").cast("int").alias("quantity"),
        F.col("unitsinstock").cast("bigint").alias("unitsinstock")), f"{database}.cancelled_orders")
    given_back = returned.select("productid", (-F.col("returned")).alias("delta"))
    for table, rows in (("order_details", lines.join(cancelled, "orderid", "left_anti")),
                        ("orders", orders.join(cancelled, "orderid", "left_anti")),
                        ("products", update_relative(stored_products, "productid", "unitsinstock", given_back))):
        insert_named(cut_lineage(rows), f"{database}.{table}", replace=True)
    return result
