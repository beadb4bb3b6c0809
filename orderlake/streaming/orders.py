"""Streams of order exports and order lines.

`current orders`: header exports arrive in any order and batching; the
table holds, per order, the version with the greatest `extracted_at` seen
so far.  Each micro-batch logs its own latest version per order; reading
the table keeps the latest logged version per order, so an older version
arriving late never replaces a newer one and exact repeats change nothing.

`order lines`: arriving lines are de-duplicated against every line seen
before (streaming state keyed by the whole row), lines with a null price,
quantity or discount go to a quarantine, and the rest are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import money
from orderlake.model import RAW_SCHEMAS, TYPED_SCHEMAS
from orderlake.operators.versions import current_orders, latest_versions
from orderlake.sources.files import stream_table
from orderlake.streaming.common import BATCH_COL, read_batches, start, write_batch

ORDERS_LOG = "versions"
LINES = "lines"
LINES_QUARANTINE = "quarantine"


def start_current_orders(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert arriving header exports into the current-orders table at `target`."""
    stream = stream_table(spark, source, "order_headers",
                          max_files_per_trigger=max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_orders(batch), f"{target}/{ORDERS_LOG}", batch_id)

    return start(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


def read_current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The current-orders table: latest version per order over all logged batches."""
    log = read_batches(spark, f"{target}/{ORDERS_LOG}", RAW_SCHEMAS["order_headers"])
    return latest_versions(log.drop(BATCH_COL), "orderid", "extracted_at")


def start_order_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append arriving order lines once each, quarantining lines missing required values."""
    stream = stream_table(spark, source, "order_details",
                          max_files_per_trigger=max_files_per_trigger).dropDuplicates()

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        missing = (F.col("unitprice").isNull() | F.col("quantity").isNull()
                   | F.col("discount").isNull())
        good = batch.filter(~missing).select(
            "orderid", "productid", money("unitprice").alias("unitprice"),
            F.col("quantity").cast("int").alias("quantity"), money("discount").alias("discount"))
        bad = batch.filter(missing).withColumn("rule", F.lit("not_null"))
        write_batch(good, f"{target}/{LINES}", batch_id)
        write_batch(bad, f"{target}/{LINES_QUARANTINE}", batch_id)
        batch.unpersist()

    return start(stream.writeStream.foreachBatch(append), checkpoint, available_now)


def read_order_lines(spark: SparkSession, target: str) -> DataFrame:
    """The appended lines table."""
    return read_batches(spark, f"{target}/{LINES}", TYPED_SCHEMAS["order_details"]).drop(BATCH_COL)


def read_line_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/{LINES_QUARANTINE}",
                        RAW_SCHEMAS["order_details"] + ", rule STRING").drop(BATCH_COL)


def compact_current_orders(spark: SparkSession, target: str) -> int | None:
    """Replace the logged versions by the latest version per order."""
    from orderlake.streaming.common import compact_batches
    return compact_batches(spark, f"{target}/{ORDERS_LOG}", RAW_SCHEMAS["order_headers"],
                           lambda rows: latest_versions(rows.drop(BATCH_COL), "orderid",
                                                        "extracted_at"))
