"""Approximate aggregates for dashboards over very large histories.

Each is one aggregation whose per-partition sketches merge map-side, so a
hot key never gathers its rows in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import rtrim_blanks

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000
# Frequent-items sketch map capacity.  While the number of distinct items stays
# below three quarters of the capacity the counts are exact.
TOP_K_CAPACITY = 100_000


def approx_distinct_customers_by_month(order_headers: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per calendar month."""
    rows = order_headers.filter(F.col("orderdate").isNotNull() & F.col("customerid").isNotNull())
    return (rows.groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month"))
            .agg(F.approx_count_distinct(rtrim_blanks("customerid"), DISTINCT_RSD)
                 .cast("double").alias("customers")))


def approx_quantity_percentiles(fact: DataFrame) -> DataFrame:
    """Exact line count and approximate median, p90 and p99 quantity per product."""
    rows = fact.filter(F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = rows.groupBy("productid").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("productid", "lines",
                      F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"),
                      F.col("_q")[2].cast("int").alias("p99"))


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all lines, found in one pass.

    One aggregation computes the line count and a frequent-items sketch
    together; the reporting threshold sits halfway between `min_share` and
    half of it, so sketch error can neither drop a product at `min_share`
    nor admit one below half of it.  At most 1 / (0.75 * min_share) products
    (133 at one percent) can reach the threshold, so the sketch returns that
    many items and never cuts off a product that qualifies.
    """
    items_needed = math.ceil(1 / (0.75 * min_share)) + 1
    sketch = F.expr(f"approx_top_k(productid, {items_needed}, "
                    f"{max(TOP_K_CAPACITY, 4 * items_needed)})")
    agg = fact.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").cast("bigint").alias("productid"),
                         F.col("t.count").cast("double").alias("lines"),
                         (F.col("t.count") / F.col("n")).cast("double").alias("share"))
            .filter(F.col("share") >= 0.75 * min_share))


# Registers of the stored sketches, as a power of two: a standard error below one percent.
REACH_REGISTERS = 14


def reach_summary(fact: DataFrame) -> DataFrame:
    """Per year, month and product a sketch of the customers who bought it.

    Unlike counts, sketches add up: a customer who is in several of them counts once in their union.
    """
    rows = fact.filter("customerid is not null and orderdate is not null")
    return (rows.groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month"),
                         F.col("productid").alias("product"))
            .agg(F.hll_sketch_agg("customerid", REACH_REGISTERS).alias("sketch")))


def reach_of_levels(summary: DataFrame) -> DataFrame:
    """Estimated customers by month, year and all time, of every product and of all, from their sketches.

    Columns that a level does not have are null.  Each level is the union of the next finer one.
    """
    def union(finer: DataFrame, *keys: str) -> DataFrame:
        return finer.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))

    by_year = union(summary, "year", "product")
    years = union(by_year, "year")
    levels = [summary, by_year, union(by_year, "product"), union(summary, "year", "month"), years,
              union(years).filter("sketch is not null")]
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level, allowMissingColumns=True)
    return every.select("year", "month", "product", F.hll_sketch_estimate("sketch").cast("double").alias("customers"))
