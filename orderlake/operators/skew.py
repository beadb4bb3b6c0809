"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed sort-merge join only when both sides
arrive straight from a shuffle.  A lookup that is itself an aggregate (one
row per name, per key) breaks that pattern, so a hot name would land in one
task.  `salted_left_join` handles such keys itself: keys holding more rows
than an average shuffle partition are found with one map-side-combined
count, their rows on the large side are spread over several salt values,
and their lookup rows are copied once per salt.  Other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of ways a hot key's rows are spread.
SALTS = 32


def hot_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys (null included) holding more rows than an average shuffle partition.

    At most `partitions` keys can qualify, so the result is bounded by the
    partition count whatever the data size, and may be broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.filter(F.col("_rows") * F.lit(partitions) > total).select(
        F.col(key).alias("_hot_key"))


def salted_left_join(big: DataFrame, lookup: DataFrame, key: str, salts: int = SALTS,
                     counted: DataFrame | None = None) -> DataFrame:
    """`big` left-joined to `lookup` (one row per key) on `key`, hot keys spread over salts.

    The result equals `big.join(lookup, key, "left")`.  Salts come from a
    hash of each row's values, so a recomputed task assigns the same salts.
    Hot keys are found in `counted`, by default `big`; where `big` is costly
    to compute, pass the raw table that its keys come from.
    A streaming `big` joins directly: each micro-batch is bounded, and
    aggregates over a stream cannot feed a scalar subquery.
    """
    if big.isStreaming:
        return big.join(lookup, key, "left")
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(big if counted is None else counted, key, partitions).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts)))
                              .otherwise(F.lit(0)))
                  .drop("_hot_key", "_hot"))
    salted_lookup = (lookup.join(hot, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
                     .withColumn("_salt", F.explode(
                         F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                         .otherwise(F.array(F.lit(0)))))
                     .drop("_hot_key", "_hot"))
    return salted_big.join(salted_lookup, [key, "_salt"], "left").drop("_salt")
