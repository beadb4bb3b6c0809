"""Sale processing queries over a folder of raw tables.

The request table is processed as if each request were recorded one at a
time in `seq` order; see `orderlake.operators.sales`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import names, sales
from orderlake.sources.raw import RawTables


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return sales.validate_requests(raw.sale_requests, raw.customers, raw.products,
                                   raw.employees)


def _base(spark: SparkSession, base_dir: str):
    return sales.next_order_key_base(RawTables(spark, base_dir).order_headers)


def validate_sale_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved keys and first validation status of every sale request."""
    return _validated(spark, base_dir).select("seq", "customerid", "productid", "status")


def assign_order_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free new order keys for the valid requests, in seq order."""
    keyed = sales.assign_order_keys(_validated(spark, base_dir), _base(spark, base_dir))
    return keyed.filter(F.col("orderid").isNotNull()).select("seq", "orderid")


def guarded(spark: SparkSession, base_dir: str, with_restocks: bool = False):
    raw = RawTables(spark, base_dir)
    return sales.guarded_outcomes(_validated(spark, base_dir), raw.products,
                                  _base(spark, base_dir),
                                  raw.restocks if with_restocks else None)


def unchecked(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return sales.unchecked_outcomes(_validated(spark, base_dir), raw.products,
                                    _base(spark, base_dir))


def process_sales_unchecked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid request recorded with no stock guard."""
    return unchecked(spark, base_dir).select(*sales.OUTCOME_COLUMNS)


def process_sales_guarded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests recorded in order, refusing sales that would oversell."""
    outcomes, _ = guarded(spark, base_dir)
    return outcomes.select(*sales.OUTCOME_COLUMNS)


def process_sales_with_restocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guarded processing with stock resets applied between requests."""
    outcomes, _ = guarded(spark, base_dir, with_restocks=True)
    return outcomes.select(*sales.OUTCOME_COLUMNS)


def stock_after_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening, sold and closing stock of every product after guarded processing."""
    outcomes, _ = guarded(spark, base_dir)
    return sales.stock_position(RawTables(spark, base_dir).products, outcomes)


def oversold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products left with negative stock by unchecked processing."""
    position = sales.stock_position(RawTables(spark, base_dir).products, unchecked(spark, base_dir))
    return position.filter(F.col("closing_stock") < 0)


def sale_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and quantity per guarded outcome status."""
    outcomes, _ = guarded(spark, base_dir)
    return sales.outcome_summary(outcomes)


def reorder_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active products at or below their reorder level after guarded sales."""
    products = RawTables(spark, base_dir).products
    outcomes, _ = guarded(spark, base_dir)
    position = sales.stock_position(products, outcomes).select("productid", "closing_stock")
    return (position.join(products.select("productid", "productname", "discontinued",
                                          "reorderlevel", "unitsonorder"), "productid")
            .filter((F.col("discontinued") == 0) & F.col("closing_stock").isNotNull()
                    & F.col("reorderlevel").isNotNull()
                    & (F.col("closing_stock") <= F.col("reorderlevel")))
            .select("productid", "productname", "closing_stock", "reorderlevel", "unitsonorder"))


def restock_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's stock after applying every reset by name."""
    raw = RawTables(spark, base_dir)
    return sales.restocked_products(raw.products, raw.restocks)


def run_guarded_sales(spark: SparkSession, base_dir: str, out_dir: str,
                      with_restocks: bool = False) -> DataFrame:
    """Decide, store the outcomes, then post orders, lines and closing stock.

    The outcomes are written first; the three posted tables derive from that
    stored copy, so a failed run can be repeated with the same result.
    """
    outcomes, closing = guarded(spark, base_dir, with_restocks)
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    closing.write.mode("overwrite").parquet(f"{out_dir}/closing")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    sales.post_sales(stored, spark.read.parquet(f"{out_dir}/closing"),
                     RawTables(spark, base_dir).products, out_dir)
    return stored.select(*sales.OUTCOME_COLUMNS)


def run_unchecked_sales(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Record every valid request without a stock guard, then post the sales.

    As with the guarded job, the outcomes are stored first and the orders,
    lines and catalog with reduced stock are derived from the stored copy.
    """
    outcomes = unchecked(spark, base_dir)
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    closing = sales.closing_from_outcomes(stored)
    sales.post_sales(stored, closing, RawTables(spark, base_dir).products, out_dir)
    return stored.select(*sales.OUTCOME_COLUMNS)


def run_restock_products(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the catalog with every stock reset applied as a new table version."""
    raw = RawTables(spark, base_dir)
    levels = sales.restocked_products(raw.products, raw.restocks).select(
        "productid", F.col("unitsinstock").alias("_level"))
    updated = (raw.products.join(levels, "productid", "left")
               .withColumn("unitsinstock", F.col("_level")).drop("_level")
               .select(*raw.products.columns))
    updated.write.mode("overwrite").parquet(f"{out_dir}/products")
    return spark.read.parquet(f"{out_dir}/products")


def likely_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests refused for an unknown customer, with the customer most likely meant."""
    refused = _validated(spark, base_dir).filter("status = 'unknown_customer'")
    return names.likely_customers(refused, RawTables(spark, base_dir).customers)
