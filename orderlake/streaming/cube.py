"""Keep the activity cube current as order lines and header exports arrive.

Lines and headers arrive as two streams in any order.  Each micro-batch logs
its headers and lines, and compares what its orders counted for before with
what they count for now: an order's current header (the version with the
greatest `extracted_at`) and its distinct lines.  The differences are logged as
signed count deltas per (year, month, client, product).  A line counts once its
order's header has arrived; a newer header moves the order's lines to its
new group; a repeated line changes nothing.  The cube is the sum of all
logged deltas per group, groups at 0 dropped.

A batch reads the log of headers and lines once, for the orders that it
touches; compaction keeps that log at one header per order and no repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import rtrim_blanks
from orderlake.sources.files import stream_table
from orderlake.streaming.common import BATCH_COL, compact_batches, compacted_upto, read_batches, start, write_batch

HEADER_COLUMNS = ["ext_us", "client", "year", "month"]
LINE_COLUMNS = ["productid", "unitprice", "quantity", "discount"]
EVENT_SCHEMA = ("orderid BIGINT, kind INT, ext_us BIGINT, client STRING, year INT, month INT, "
                "productid BIGINT, unitprice DOUBLE, quantity INT, discount DOUBLE")
DELTA_SCHEMA = "year INT, month INT, client STRING, product BIGINT, delta BIGINT"
DELTAS = "deltas"
EVENTS = "events"


def _distinct_events(events: DataFrame) -> DataFrame:
    """The latest header of each order, and each line once."""
    headers = (events.filter("kind = 0").groupBy("orderid", "kind")
               .agg(F.max(F.struct(*HEADER_COLUMNS)).alias("latest")).select("orderid", "kind", "latest.*"))
    lines = events.filter("kind = 1").select("orderid", "kind", *LINE_COLUMNS).distinct()
    return headers.unionByName(lines, allowMissingColumns=True)


def cube_deltas(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """How the cube changes when events arrive for orders of which `known` holds all earlier events."""
    touched = known.join(arrived.select("orderid").distinct(), "orderid", "left_semi")
    events = touched.withColumn("before", F.lit(True)).unionByName(arrived.withColumn("before", F.lit(False)))
    header = F.struct(*HEADER_COLUMNS)
    headers = events.filter("kind = 0").groupBy("orderid").agg(
        F.max(F.when(F.col("before"), header)).alias("old"), F.max(header).alias("new"))
    lines = (events.filter("kind = 1").groupBy("orderid", *LINE_COLUMNS).agg(F.max("before").alias("before"))
             .groupBy("orderid", F.col("productid").alias("product"))
             .agg(F.count_if("before").alias("counted"), F.count(F.lit(1)).alias("counts")))
    signed = F.array(F.struct(F.col("old").alias("group"), (-F.col("counted")).alias("delta")),
                     F.struct(F.col("new").alias("group"), F.col("counts").alias("delta")))
    return (lines.join(headers, "orderid").select("product", F.inline(signed)).filter("group is not null")
            .groupBy("group.year", "group.month", "group.client", "product")
            .agg(F.sum("delta").alias("delta")).filter("delta <> 0"))


def cube_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines as one event stream keyed by order."""
    h = headers.select(
        "orderid", F.lit(0).alias("kind"), F.unix_micros("extracted_at").alias("ext_us"),
        rtrim_blanks("customerid").alias("client"), F.year("orderdate").alias("year"),
        F.month("orderdate").alias("month"), F.lit(None).cast("bigint").alias("productid"),
        F.lit(None).cast("double").alias("unitprice"), F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("double").alias("discount"))
    line = lines.select(
        "orderid", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("ext_us"),
        F.lit(None).cast("string").alias("client"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"), "productid", "unitprice", "quantity", "discount")
    return h.unionByName(line)


def start_activity_cube(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain the activity cube from arriving header exports and order lines."""
    headers = stream_table(spark, source, "order_headers",
                           max_files_per_trigger=max_files_per_trigger)
    lines = stream_table(spark, source, "order_details",
                         max_files_per_trigger=max_files_per_trigger)

    def log(batch: DataFrame, batch_id: int) -> None:
        session, events = batch.sparkSession, f"{target}/{EVENTS}"
        upto = compacted_upto(session, events)
        if upto is not None and batch_id <= upto:
            return  # a replay; events are logged last, so all of the batch was
        arrived = _distinct_events(batch)
        known = read_batches(session, events, EVENT_SCHEMA).filter(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)
        write_batch(cube_deltas(known, arrived), f"{target}/{DELTAS}", batch_id)
        write_batch(arrived, events, batch_id)

    return start(cube_events(headers, lines).writeStream.foreachBatch(log), checkpoint, available_now)


def read_activity_cube(spark: SparkSession, target: str) -> DataFrame:
    """The cube: logged deltas summed per group, empty groups dropped."""
    deltas = read_batches(spark, f"{target}/{DELTAS}", DELTA_SCHEMA)
    return (deltas.groupBy("year", "month", "client", "product")
            .agg(F.sum("delta").cast("bigint").alias("howmany"))
            .filter(F.col("howmany") != 0))


def compact_activity_cube(spark: SparkSession, target: str) -> None:
    """Replace logged deltas by their sum per group (groups at 0 dropped), and logged events by those that count."""
    compact_batches(spark, f"{target}/{DELTAS}", DELTA_SCHEMA,
                    lambda rows: rows.groupBy("year", "month", "client", "product")
                    .agg(F.sum("delta").alias("delta")).filter(F.col("delta") != 0))
    compact_batches(spark, f"{target}/{EVENTS}", EVENT_SCHEMA, _distinct_events)
