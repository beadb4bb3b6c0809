"""Hourly counts over the sale request stream.

Every request counts in the hour (UTC) of its own `received_at`, however
late it arrives, so nothing is dropped.  Each micro-batch logs its partial
counts per hour and its distinct (hour, customer name) pairs; the hourly
table sums the partials and counts the distinct pairs, so the distinct
count stays exact across batches without keeping sets in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.files import stream_table
from orderlake.streaming.common import read_batches, start, write_batch

PARTIALS = "partials"
PAIRS = "customers"


def hour_of(ts: str) -> F.Column:
    return F.window(ts, "1 hour").start


def start_hourly_requests(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Count arriving requests and requested units per hour of request time."""
    stream = stream_table(spark, source, "sale_requests",
                          max_files_per_trigger=max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.select(hour_of("received_at").alias("window_start"), "who", "quantity")
        partial = (hourly.groupBy("window_start")
                   .agg(F.count(F.lit(1)).alias("requests"),
                        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))
        pairs = hourly.filter(F.col("who").isNotNull()).select("window_start", "who").distinct()
        write_batch(partial, f"{target}/{PARTIALS}", batch_id)
        write_batch(pairs, f"{target}/{PAIRS}", batch_id)

    return start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_hourly_requests(spark: SparkSession, target: str) -> DataFrame:
    """Requests, units and distinct customer names per hour with at least one request."""
    partials = read_batches(spark, f"{target}/{PARTIALS}",
                            "window_start TIMESTAMP, requests BIGINT, units BIGINT")
    pairs = read_batches(spark, f"{target}/{PAIRS}", "window_start TIMESTAMP, who STRING")
    totals = partials.groupBy("window_start").agg(F.sum("requests").alias("requests"),
                                                  F.sum("units").alias("units"))
    customers = pairs.groupBy("window_start").agg(F.count_distinct("who").alias("customers"))
    return (totals.join(customers, "window_start", "left")
            .select("window_start", F.col("requests").cast("bigint"),
                    F.col("units").cast("bigint"),
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")))


def compact_hourly_requests(spark: SparkSession, target: str) -> None:
    """Replace logged partial counts by per-hour sums and pairs by distinct pairs."""
    from orderlake.streaming.common import compact_batches
    compact_batches(spark, f"{target}/{PARTIALS}",
                    "window_start TIMESTAMP, requests BIGINT, units BIGINT",
                    lambda rows: rows.groupBy("window_start").agg(
                        F.sum("requests").alias("requests"), F.sum("units").alias("units")))
    compact_batches(spark, f"{target}/{PAIRS}", "window_start TIMESTAMP, who STRING",
                    lambda rows: rows.select("window_start", "who").distinct())
