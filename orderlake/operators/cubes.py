"""Stored aggregates over the order-line fact and the reports read from them.

A cube here is a plain grouped count or a distinct projection that is
stored; it has no subtotal rows.  Roll-ups and rankings read the cube,
which is far smaller than the fact it summarises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import line_value, price_band, sum_or_zero, year_month_key


def activity_cube(fact: DataFrame) -> DataFrame:
    """Order lines per (year, month, client, product); null dates and clients are groups.

    A hash aggregate with a map-side partial count, so a hot client or
    product is combined before the shuffle.
    """
    return (fact.groupBy(F.year("orderdate").alias("year"),
                         F.month("orderdate").alias("month"),
                         F.col("customerid").alias("client"),
                         F.col("productid").alias("product"))
            .agg(F.count(F.lit(1)).alias("howmany")))


def price_cube(fact: DataFrame) -> DataFrame:
    """Distinct (year-month, price band, price, quantity) with one line's value.

    Repeats collapse, so `total` is one line's value, never a sum.
    """
    return fact.select(
        year_month_key("orderdate").alias("month"),
        price_band("unitprice").alias("pricerange"),
        F.col("unitprice").alias("price"),
        F.col("quantity").alias("quantity"),
        line_value("unitprice", "quantity").alias("total"),
    ).distinct()


def cube_rollup(cube: DataFrame, dims: list[str], measure: str = "howmany",
                out: str = "sum") -> DataFrame:
    """Sum a stored count up to fewer dimensions."""
    return cube.groupBy(*dims).agg(F.sum(measure).cast("bigint").alias(out))


def top_groups(rolled: DataFrame, k: int, measure: str, tie_cols: list[str]) -> DataFrame:
    """The k largest groups, largest first; ties by the group columns ascending, nulls last.

    Planned as a TakeOrderedAndProject: each partition keeps its own top k
    and only those rows meet in the final merge.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_cols]
    return rolled.orderBy(*order).limit(k)


def price_band_lines(fact: DataFrame) -> DataFrame:
    """Lines and line value per price band."""
    return (fact.groupBy(price_band("unitprice").alias("pricerange"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_or_zero(line_value("unitprice", "quantity"), "decimal(23,2)")
                 .alias("value")))


def cube_deltas(order_headers: DataFrame, order_details: DataFrame, is_new: Column) -> DataFrame:
    """Signed line-count changes per cube group caused by the new order versions.

    Only orders with a new version (`is_new`) are touched: their lines are
    withdrawn from the group of their previous current version (if any) and
    added to the group of their current version over all versions.
    """
    from orderlake.operators.star import distinct_lines
    from orderlake.operators.versions import current_orders

    touched = order_headers.filter(is_new).select("orderid").distinct()
    old = current_orders(order_headers.filter(~is_new).join(touched, "orderid", "left_semi"))
    new = current_orders(order_headers.join(touched, "orderid", "left_semi"))
    lines = distinct_lines(order_details.join(touched, "orderid", "left_semi")).select(
        "orderid", "productid")

    def contribution(orders: DataFrame, sign: int) -> DataFrame:
        return (lines.join(orders.select("orderid", "customerid", "orderdate"), "orderid")
                .groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month"),
                         F.col("customerid").alias("client"), F.col("productid").alias("product"))
                .agg((F.count(F.lit(1)) * sign).alias("delta")))

    return (contribution(new, 1).unionByName(contribution(old, -1))
            .groupBy("year", "month", "client", "product")
            .agg(F.sum("delta").alias("delta"))
            .filter(F.col("delta") != 0))


CUBE_KEYS = ["year", "month", "client", "product"]


def merge_deltas(cube: DataFrame, delta: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Add signed deltas to a cube; groups that reach 0 disappear, or stay with `keep_empty`."""
    d = delta.select(*[F.col(k).alias(f"_d_{k}") for k in CUBE_KEYS],
                     F.col("delta").alias("_d_delta"))
    on = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in CUBE_KEYS]
    merged = cube.select(*CUBE_KEYS, "howmany").join(d, on, "full_outer").select(
        *[F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in CUBE_KEYS],
        (F.coalesce(F.col("howmany"), F.lit(0)) + F.coalesce(F.col("_d_delta"), F.lit(0)))
        .cast("bigint").alias("howmany"))
    return merged if keep_empty else merged.filter(F.col("howmany") != 0)


def refresh_activity_cube(cube: DataFrame, order_headers: DataFrame,
                          order_details: DataFrame, cutoff) -> DataFrame:
    """Bring a cube built from versions extracted before `cutoff` up to date.

    Only orders with a version at or after the cutoff are touched; their
    signed deltas are aggregated and merged into the cube.
    """
    is_new = F.col("extracted_at") >= F.lit(cutoff).cast("timestamp")
    return merge_deltas(cube, cube_deltas(order_headers, order_details, is_new))
