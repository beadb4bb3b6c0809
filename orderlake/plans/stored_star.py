"""The star schema as stored tables of one namespace, and the reports that read its cube.

Each `store_*` function replaces its table whole and returns the stored rows.  A table notes the
folder and order files that it was made from; the cube's readers build the fact and the cube first
when the namespace has none from these files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import approx, cubes, star
from orderlake.operators.changes import customer_history, orders_with_customer_then
from orderlake.operators.ingest import ingest_customers
from orderlake.operators.versions import current_orders
from orderlake.plans import star_queries
from orderlake.session import scratch_path
from orderlake.sources.catalog import is_stored_from, open_namespace, store_table, store_table_from
from orderlake.sources.raw import RawTables, files_digest

NAMESPACE = "analytics"


def _source(spark: SparkSession, base_dir: str) -> str:
    """The folder and the state of its order files, so that new files lead to new tables."""
    return f"{base_dir} {files_digest(spark, base_dir, 'order_headers', 'order_details')}"


def _store(spark: SparkSession, base_dir: str, name: str, rows: DataFrame) -> DataFrame:
    return store_table_from(rows, f"{open_namespace(spark, NAMESPACE)}.{name}", _source(spark, base_dir))


def _store_dimension(spark: SparkSession, base_dir: str, name: str, key: str, rows: DataFrame) -> DataFrame:
    """Store a dimension; null and repeated keys are listed in `<name>_breaches`."""
    stored = _store(spark, base_dir, name, rows)
    store_table(star.key_breaches(stored, key, name), f"{NAMESPACE}.{name}_breaches")
    return stored


def store_customer_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension, stored with a check of its key."""
    return _store_dimension(spark, base_dir, "customer_dim", "customerid",
                            star_queries.build_customer_dim(spark, base_dir))


def store_order_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dimension, stored with a check of its key."""
    return _store_dimension(spark, base_dir, "order_dim", "orderid",
                            star_queries.build_order_dim(spark, base_dir))


def store_product_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension, stored with a check of its key."""
    return _store_dimension(spark, base_dir, "product_dim", "productid",
                            star_queries.build_product_dim(spark, base_dir))


def store_orderline_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-line fact, stored; breaches of its key and references go to `orderline_fact_breaches`."""
    fact = _store(spark, base_dir, "orderline_fact", star_queries.fact_of(spark, base_dir))
    store_table(star_queries.star_integrity(spark, base_dir, fact), f"{NAMESPACE}.orderline_fact_breaches")
    return fact


def store_activity_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per year, month, client and product, stored as `productivity`."""
    return _store(spark, base_dir, "productivity", star_queries.build_activity_cube(spark, base_dir))


def store_price_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct prices and quantities per month and price band, stored as `salesprice`."""
    return _store(spark, base_dir, "salesprice", star_queries.build_price_cube(spark, base_dir))


def customer_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers at every level, from sketches stored as `customer_reach`."""
    return approx.reach_of_levels(_store(spark, base_dir, "customer_reach",
                                         approx.reach_summary(star_queries.fact_of(spark, base_dir))))


def _cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored activity cube, built with the fact when absent or made from other files."""
    cube, fact = f"{NAMESPACE}.productivity", f"{NAMESPACE}.orderline_fact"
    source = _source(spark, base_dir)
    if not is_stored_from(spark, cube, source):
        if not is_stored_from(spark, fact, source):
            _store(spark, base_dir, "orderline_fact", star_queries.fact_of(spark, base_dir))
        _store(spark, base_dir, "productivity", cubes.activity_cube(spark.table(fact)))
    return spark.table(cube)


def busiest_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two months of the year with the most order lines, from the stored cube."""
    return cubes.top_groups(cubes.cube_rollup(_cube(spark, base_dir), ["month"]), 2, "sum", ["month"])


def top_month_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three (month, client) pairs with the most order lines, from the stored cube."""
    keys = ["month", "client"]
    return cubes.top_groups(cubes.cube_rollup(_cube(spark, base_dir), keys), 3, "sum", keys)


def lines_per_year_and_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored cube rolled up to lines per year and product."""
    return cubes.cube_rollup(_cube(spark, base_dir), ["year", "product"])


def refreshed_activity_cube(spark: SparkSession, base_dir: str,
                            cutoff: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Store the cube as of `cutoff`, then bring the stored months up to date with later exports."""
    cube_dir = scratch_path(spark, "activity_cube")
    star_queries.store_activity_cube(spark, base_dir, cube_dir, cutoff)
    return star_queries.refresh_stored_cube(spark, base_dir, cube_dir, scratch_path(spark, "cube_stages"))


def store_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's names, regions and cities over time, stored as `customer_dim_history`."""
    raw = RawTables(spark, base_dir)
    return _store(spark, base_dir, "customer_dim_history", customer_history(
        ingest_customers(raw.customers).accepted, raw.customer_changes, raw.order_headers))


def orders_with_past_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with the name, region and city that its customer had on the order date."""
    return orders_with_customer_then(current_orders(RawTables(spark, base_dir).order_headers),
                                     store_customer_history(spark, base_dir))
