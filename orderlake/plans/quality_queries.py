"""Loading and data-quality queries over a folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import ingest, quality
from orderlake.sources import catalog
from orderlake.sources.raw import RawTables
from orderlake.session import cut_lineage, scratch_path


def _model_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, base_dir)
    return {t: getattr(raw, t) for t in quality.MODEL_TABLES}


def ingest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the typed customers table."""
    return ingest.ingest_customers(RawTables(spark, base_dir).customers).accepted


def ingest_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the typed employees table."""
    return ingest.ingest_employees(RawTables(spark, base_dir).employees).accepted


def ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the typed products table."""
    return ingest.ingest_products(RawTables(spark, base_dir).products).accepted


def ingest_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted latest order versions of the typed orders table."""
    raw = RawTables(spark, base_dir)
    return ingest.ingest_order_headers(raw.order_headers, raw.customers, raw.employees).accepted


def ingest_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines of the typed order_details table."""
    raw = RawTables(spark, base_dir)
    return ingest.ingest_order_details(raw.order_details, raw.order_headers,
                                       raw.products).accepted


def null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of every declared not-null column."""
    return quality.null_violations(_model_tables(spark, base_dir))


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw values that do not fit their declared type."""
    return quality.domain_violations(_model_tables(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary key values held by more than one raw row."""
    return quality.duplicate_keys(_model_tables(spark, base_dir))


def duplicate_line_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line composite keys on more than one raw line."""
    return quality.duplicate_line_keys(RawTables(spark, base_dir).order_details)


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign key values with no parent row."""
    return quality.orphan_references(_model_tables(spark, base_dir))


def integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared rule of the five raw tables, as one report."""
    return quality.integrity_report(_model_tables(spark, base_dir))


def checked_append_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations that refuse appending the order header batch to an empty orders table."""
    raw = RawTables(spark, base_dir)
    return quality.batch_violations(raw.order_headers, raw.customers, raw.employees)


def run_checked_append_orders(spark: SparkSession, base_dir: str, database: str,
                              location: str | None = None) -> DataFrame:
    """Append the order header batch to `database.orders` as one unit, or refuse it.

    The batch is materialised once so the rows checked are the rows written.
    Returns the violations (empty when the batch was appended).
    """
    raw = RawTables(spark, base_dir)
    catalog.create_namespace(spark, database, location)
    table = f"{database}.orders_raw"
    if not spark.catalog.tableExists(table):
        raw.order_headers.limit(0).write.format("parquet").saveAsTable(table)
    batch = cut_lineage(raw.order_headers)
    violations = cut_lineage(quality.batch_violations(
        batch, raw.customers, raw.employees, existing=spark.table(table)))
    try:
        catalog.checked_append(batch, table, violations)
    except catalog.BatchRefused:
        pass
    return violations


def load_table(spark: SparkSession, base_dir: str, database: str, table: str,
               afresh: bool = False) -> DataFrame:
    """Load one raw table into its typed table, with rejected rows in `<table>_quarantine`.

    Customers, employees and products refuse keys already stored; orders and order lines are
    replaced whole, and with `afresh` so is every table.
    """
    raw = RawTables(spark, base_dir)
    key = None
    if table == "customers":
        loaded, key = ingest.ingest_customers(raw.customers), "customerid"
    elif table == "employees":
        loaded, key = ingest.ingest_employees(raw.employees), "employeeid"
    elif table == "products":
        loaded, key = ingest.ingest_products(raw.products), "productid"
    elif table == "orders":
        loaded = ingest.ingest_order_headers(raw.order_headers, raw.customers, raw.employees)
    else:
        loaded = ingest.ingest_order_details(raw.order_details, raw.order_headers, raw.products)
    name = f"{database}.{table}"
    catalog.create_typed_table(spark, database, table)
    return catalog.write_loaded(loaded, name, f"{name}_quarantine",
                                refuse_existing_keys=[key] if key and not afresh else None)


def load_model(spark: SparkSession, base_dir: str, database: str,
               location: str | None = None) -> None:
    """Load the five raw tables into typed tables of one namespace, with quarantines.

    Repeating a run over the same files leaves every typed table as it was.
    """
    catalog.create_namespace(spark, database, location)
    for table in ("customers", "employees", "products", "orders", "order_details"):
        load_table(spark, base_dir, database, table)


def describe_model(spark: SparkSession, base_dir: str, database: str = "retail_model",
                   location: str | None = None) -> DataFrame:
    """Columns of the five typed tables as stored in the catalog after loading."""
    if location is None and not spark.catalog.databaseExists(database):
        location = os.path.join(scratch_path(spark, "warehouse"), f"{database}.db")
    load_model(spark, base_dir, database, location)
    return catalog.list_columns(
        spark, database, ["customers", "employees", "products", "orders", "order_details"])


def apply_customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed customers table after merging the whole change feed."""
    from orderlake.operators.changes import apply_customer_changes as merge
    raw = RawTables(spark, base_dir)
    typed = ingest.ingest_customers(raw.customers).accepted
    table, _ = merge(typed, raw.customer_changes, raw.order_headers)
    return table


def run_customer_changes(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the merged customers table and the refused changes as new versions.

    Both outputs derive from the inputs alone, so a rerun after a failure
    rewrites the same folders with the same rows.
    """
    from orderlake.operators.changes import apply_customer_changes as merge
    raw = RawTables(spark, base_dir)
    typed = ingest.ingest_customers(raw.customers).accepted
    table, refused = merge(typed, raw.customer_changes, raw.order_headers)
    table.write.mode("overwrite").parquet(f"{out_dir}/customers")
    refused.write.mode("overwrite").parquet(f"{out_dir}/customers_quarantine")
    return spark.read.parquet(f"{out_dir}/customers")


def run_integrity_report(spark: SparkSession, base_dir: str, table: str,
                         strict: bool = False) -> DataFrame:
    """Write the integrity report to `table`; with `strict`, fail when it is not empty.

    The report is written before the check, so a failing strict run still
    leaves the violations to look at.
    """
    report = quality.integrity_report(_model_tables(spark, base_dir))
    catalog.store_table(report, table)
    stored = spark.table(table)
    if strict:
        quality.check_strict(stored)
    return stored
