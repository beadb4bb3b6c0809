"""Orders as baskets: one row per order with the set of its products, and the pairs within baskets.

A basket holds no product twice, so it is never longer than the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, *order_columns: str) -> DataFrame:
    """Per orderid its `products`, each once and ascending; `order_columns` are the same on all lines of an order."""
    return (lines.filter("productid is not null").groupBy("orderid", *order_columns)
            .agg(F.sort_array(F.collect_set("productid")).alias("products")))


def pairs_together(baskets: DataFrame) -> DataFrame:
    """Per pair of products, product_a < product_b, the number of baskets (`orders`) that hold both.

    Pairs move before they are counted.  Most tasks would meet most pairs of the catalog, so counting
    them first would fill every task's memory and spare little.
    """
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    return (baskets.filter(F.size("products") > 1)
            .select("products", F.posexplode("products").alias("place", "product_a"))
            .select("product_a", F.explode(later).alias("product_b"))
            .repartition("product_a", "product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
