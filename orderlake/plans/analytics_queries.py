"""Hierarchy, approximate and planning queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import approx, hierarchy, ingest, lateness, lifetime, planning, recommend, star
from orderlake.operators.versions import current_orders
from orderlake.session import cut_lineage
from orderlake.sources.raw import RawTables


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return star.orderline_fact(raw.order_headers, raw.order_details)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return star.lines_of_orders(raw.order_headers, raw.order_details)


def management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top of each employee's reporting chain and the levels in between."""
    return hierarchy.management_chain(RawTables(spark, base_dir).employees)


def team_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of each employee and of everyone reporting to them."""
    raw = RawTables(spark, base_dir)
    return hierarchy.team_orders(raw.employees, current_orders(raw.order_headers))


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx.approx_distinct_customers_by_month(RawTables(spark, base_dir).order_headers)


def approx_quantity_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantity percentiles per product."""
    return approx.approx_quantity_percentiles(_lines(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return approx.approx_top_products(_lines(spark, base_dir))


def monthly_demand_forecast(spark: SparkSession, base_dir: str, horizon: int = 3) -> DataFrame:
    """Order lines per active product forecast for the months after the history."""
    active = RawTables(spark, base_dir).products.filter("discontinued = 0").select("productid")
    return planning.monthly_demand_forecast(_fact(spark, base_dir), horizon).join(
        active, "productid", "left_semi")


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers segmented by order recency, frequency and value."""
    customers = ingest.ingest_customers(RawTables(spark, base_dir).customers).accepted
    return planning.customer_segments(_fact(spark, base_dir), customers)


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five active products for every customer that sell together with what they bought."""
    return recommend.recommend_products(_fact(spark, base_dir), RawTables(spark, base_dir).products)


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected order value of every customer for the year from 2025 on, with a backtest."""
    raw = RawTables(spark, base_dir)
    return lifetime.customer_lifetime_value(
        ingest.ingest_customers(raw.customers).accepted,
        cut_lineage(ingest.ingest_order_headers(raw.order_headers, raw.customers, raw.employees).accepted),
        cut_lineage(ingest.ingest_order_details(raw.order_details, raw.order_headers, raw.products).accepted))


def late_shipment_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of every order open in mid-2024 to miss its required date."""
    return lateness.late_shipment_risk(current_orders(RawTables(spark, base_dir).order_headers))
