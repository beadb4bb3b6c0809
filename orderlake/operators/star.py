"""Star schema: dimension snapshots and the order-line fact.

The fact copies each line's customer and order date from its order's
current version, so line-level reports need no further join to orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import money
from orderlake.model import CUSTOMER_DIM_COLUMNS
from orderlake.operators.versions import current_orders, without_copies


def distinct_lines(order_details: DataFrame) -> DataFrame:
    """Order lines with exact repeats collapsed, those of an order together."""
    return without_copies(order_details, "orderid")


def orderline_fact(order_headers: DataFrame, order_details: DataFrame,
                   extra_order_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct order line whose order has a header.

    Customer (right-trimmed) and order date come from the order's latest
    version; money becomes decimal(12,2).  Lines without a header drop out,
    and orders without lines do not appear.  `extra_order_columns` copies
    further columns of the order's latest version onto each line.
    """
    order_cols = ["orderid", "customerid", "orderdate", *extra_order_columns]
    orders = current_orders(order_headers).select(*order_cols)
    lines = distinct_lines(order_details)
    return lines.join(orders, "orderid", "inner").select(
        "orderid", "productid",
        money("unitprice").alias("unitprice"),
        F.col("quantity").cast("int").alias("quantity"),
        money("discount").alias("discount"),
        "customerid", "orderdate", *extra_order_columns)


def known_lines(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Order lines as read whose order has a header, exact repeats included."""
    return order_details.join(order_headers.select("orderid"), "orderid", "left_semi")


def lines_of_orders(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """The fact's lines without customer and date, for queries that need no header column."""
    return (known_lines(order_headers, order_details).distinct()
            .withColumns({"unitprice": money("unitprice"), "quantity": F.col("quantity").cast("int"),
                          "discount": money("discount")}))


def customer_dim(typed_customers: DataFrame) -> DataFrame:
    """Customer dimension: key, company name, region and city, values unchanged."""
    return typed_customers.select(*CUSTOMER_DIM_COLUMNS)


def product_dim(products: DataFrame) -> DataFrame:
    """Product dimension over every product, discontinued ones included."""
    return products.select(
        "productid", "productname", money("unitprice").alias("unitprice"),
        F.col("unitsinstock").cast("int").alias("unitsinstock"))


def key_breaches(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Null and repeated keys of a dimension, in the columns of `star_integrity`."""
    return (dim.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter((F.col("rows") > 1) | F.col(key).isNull())
            .select(F.lit(f"{name}_key").alias("rule"),
                    *[(F.col(key) if c == key else F.lit(None)).cast(t).alias(c) for c, t in
                      (("orderid", "bigint"), ("productid", "bigint"), ("customerid", "string"))],
                    "rows"))


def star_integrity(fact: DataFrame, customer_dim_df: DataFrame, order_dim_df: DataFrame,
                   product_dim_df: DataFrame) -> DataFrame:
    """Breaches of the fact key and of its three dimension references.

    Each check aggregates the fact to its distinct keys first (map-side
    partial aggregation absorbs hot customers and products), then anti-joins
    that small key set against the dimension's keys.
    """
    key = ["orderid", "productid", "customerid"]
    per_key = fact.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))

    def labelled(df: DataFrame, rule: str) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), *key, "rows")

    duplicate = labelled(per_key.filter(F.col("rows") > 1), "duplicate_fact_key")
    null_customer = labelled(per_key.filter(F.col("customerid").isNull()), "null_customer")
    missing_customer = labelled(
        per_key.filter(F.col("customerid").isNotNull())
        .join(customer_dim_df.select("customerid").distinct(), "customerid", "left_anti"),
        "missing_customer")
    missing_order = labelled(
        per_key.join(order_dim_df.select("orderid").distinct(), "orderid", "left_anti"),
        "missing_order")
    missing_product = labelled(
        per_key.join(product_dim_df.select("productid").distinct(), "productid", "left_anti"),
        "missing_product")
    return (duplicate.unionByName(null_customer).unionByName(missing_customer)
            .unionByName(missing_order).unionByName(missing_product))
