"""Pick the current version of each order from repeated exports.

The order system exports a row per order version; exact copies of a row can
appear when a block is exported twice.  The current version of an order is
its row with the greatest `extracted_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import money, rtrim_blanks
from orderlake.session import gathered


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """Rows with exact repeats left out; the rows of a key stay together, sorted, for a following join.

    Rows move once, by key, and are then compared with their neighbours.  Hardly any row has copies, so
    gathering all distinct ones in memory before and after they move would only cost room.
    """
    copies = Window.partitionBy(key, *[c for c in df.columns if c != key]).orderBy(key)
    return (gathered(df, key).withColumn("_copy", F.row_number().over(copies))
            .filter("_copy = 1").drop("_copy"))


def latest_versions(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest `order_col`.

    One shuffle by key and a sort within each partition; the hash
    partitioning on the key is kept for a following join or aggregate on
    the same key.  The order uses `order_col` only: exports promise that
    rows equal in key and `order_col` are copies, so any of them is the
    answer, and columns the caller does not use are pruned before the
    shuffle instead of being carried as tie-breakers.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    # Moved first, as few rows have later versions and a sort before the shuffle would spare little.
    return (df.repartition(*keys).withColumn("_version_rank", F.row_number().over(window))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_orders(order_headers: DataFrame) -> DataFrame:
    """Latest version of each order, customer key right-trimmed, raw types kept."""
    return (latest_versions(order_headers, "orderid", "extracted_at")
            .withColumn("customerid", rtrim_blanks("customerid")))


def order_dim(order_headers: DataFrame) -> DataFrame:
    """Order dimension: key, order date, shipper and freight of the latest version."""
    return current_orders(order_headers).select(
        "orderid", "orderdate",
        F.col("shipvia").cast("bigint").alias("shipvia"),
        money("freight").alias("freight"))


def order_versions(order_headers: DataFrame) -> DataFrame:
    """Orders exported in two or more distinct versions, first against latest.

    Exact repeats collapse first (combined map-side), then each order's
    versions are summarised in one aggregate.
    """
    versions = order_headers.distinct()
    first = F.min_by(F.struct("freight", "shippeddate"), "extracted_at")
    last = F.max_by(F.struct("freight", "shippeddate"), "extracted_at")
    agg = (versions.groupBy("orderid")
           .agg(F.count(F.lit(1)).alias("versions"),
                F.min("extracted_at").alias("first_extracted"),
                F.max("extracted_at").alias("last_extracted"),
                first.alias("_first"), last.alias("_last"))
           .filter(F.col("versions") >= 2))
    return agg.select(
        "orderid", "versions", "first_extracted", "last_extracted",
        F.col("_first.freight").alias("first_freight"),
        F.col("_last.freight").alias("last_freight"),
        (~F.col("_first.shippeddate").eqNullSafe(F.col("_last.shippeddate")))
        .alias("shipped_changed"))
