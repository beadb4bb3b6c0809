"""Apply the customer change feed continuously, however late or often changes are delivered.

The stream only logs what arrives.  Reading merges the whole log with the
starting table in order of (changed_at, change_id), so a change takes its
place even if it arrives months after newer ones, and a repeated delivery
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.model import RAW_SCHEMAS
from orderlake.operators.changes import apply_customer_changes
from orderlake.sources.files import stream_table
from orderlake.streaming.common import BATCH_COL, compact_batches, read_batches, start, write_batch

CHANGES = "changes"


def start_customer_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Log arriving customer changes below `target`."""
    feed = stream_table(spark, source, "customer_changes", max_files_per_trigger=max_files_per_trigger)

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{target}/{CHANGES}", batch_id)

    return start(feed.writeStream.foreachBatch(log), checkpoint, available_now)


def read_customers(spark: SparkSession, target: str, customers: DataFrame,
                   order_headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customers table after all logged changes, and the refused changes with their reasons."""
    log = read_batches(spark, f"{target}/{CHANGES}", RAW_SCHEMAS["customer_changes"]).drop(BATCH_COL)
    return apply_customer_changes(customers, log, order_headers)


def compact_customer_changes(spark: SparkSession, target: str) -> None:
    """Replace the batches logged so far with one snapshot that holds each change once."""
    compact_batches(spark, f"{target}/{CHANGES}", RAW_SCHEMAS["customer_changes"],
                    lambda rows: rows.drop(BATCH_COL).distinct())
