"""Gap-free numbering and running totals that stay parallel.

A window ordered over a whole table (or over one hot key) runs in a single
task.  Both operators here cut the ordering column into value ranges
("buckets"), compute what each bucket contributes, prefix-sum that small
per-bucket table, and finish with a window inside each bucket.  The work is
spread over many buckets however the rows are distributed over keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per bucket.
ROWS_PER_BUCKET = 200_000
# Quantiles that cut the rows into segments of about equal counts.
SEGMENTS = 64


def with_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """Add `_bucket`: ascending value ranges of `order_col` with about ROWS_PER_BUCKET rows each.

    Approximate quantiles cut the rows into segments, and each segment is cut into equal value
    ranges, so outlying values or gaps widen the ranges of their own segment only.  The bounds are
    scalar subqueries of the same plan, so no value passes through the driver.
    """
    n = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    cuts = df.agg(F.percentile_approx(order_col, [k / SEGMENTS for k in range(SEGMENTS + 1)])
                  .alias("cuts")).scalar()
    parts = F.ceil(n / F.lit(ROWS_PER_BUCKET * SEGMENTS))
    placed = df.withColumn("_cuts", cuts).withColumn("_segment", F.least(F.lit(SEGMENTS), F.greatest(
        F.lit(1), F.size(F.filter("_cuts", lambda cut: cut <= F.col(order_col))))))
    low, high = F.get("_cuts", F.col("_segment") - 1), F.get("_cuts", F.col("_segment"))
    part = F.floor((F.col(order_col) - low) / F.greatest(high - low, F.lit(1)) * parts)
    inner = F.greatest(F.lit(0), F.least(part, parts - 1))
    return (placed.withColumn("_bucket", F.when(n <= ROWS_PER_BUCKET, F.lit(0))
                              .otherwise(F.col("_segment") * parts + inner).cast("bigint"))
            .drop("_cuts", "_segment"))


def number_rows(df: DataFrame, order_col: str | list[str], flag: Column, offset: int | Column,
                out_col: str) -> DataFrame:
    """Give rows where `flag` holds the numbers offset+1, offset+2, ... in `order_col` order.

    Other rows get null.  The ordering (one column, or several compared in
    turn) must be unique and not null; buckets are value ranges of the
    first, which must be numeric.  The
    per-bucket counts form a table of about a row per ROWS_PER_BUCKET rows,
    whose prefix sum runs in one small window and is joined back.
    """
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    b = with_buckets(df.withColumn("_flag", flag.cast("int")), order_cols[0])
    counts = b.groupBy("_bucket").agg(F.sum("_flag").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    numbered = (b.join(starts, "_bucket")
                .withColumn(out_col, F.when(
                    F.col("_flag") == 1,
                    (offset_col + F.col("_start") + F.sum("_flag").over(within)).cast("bigint"))))
    return numbered.drop("_bucket", "_flag", "_start")


def running_total(df: DataFrame, key: str, order_col: str, value: Column,
                  out_col: str) -> DataFrame:
    """Per-key running sum of `value` in `order_col` order, including the current row.

    A hot key is spread over its buckets: each (key, bucket) gets its own
    window task, and a per-(key, bucket) prefix sum supplies the offset.
    """
    b = with_buckets(df.withColumn("_v", value), order_col)
    totals = b.groupBy(key, "_bucket").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select(key, "_bucket",
                           F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (b.join(starts, [key, "_bucket"])
            .withColumn(out_col, F.col("_start") + F.coalesce(F.sum("_v").over(within), F.lit(0)))
            .drop("_bucket", "_v", "_start"))


def carried_last(df: DataFrame, key: str, part: str, order: list[str], value: Column,
                 out_col: str) -> DataFrame:
    """The last non-null `value` among the key's rows before this one, in `order` order.

    `part` cuts the order into ranges, such as days.  Every (key, part) has its own window, and the
    last value of each is carried to the parts after it, so a hot key is spread over many tasks.
    """
    rows = df.withColumn("_v", value)
    ends = rows.groupBy(key, part).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(key, part, F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    within = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [key, part], "left")
            .withColumn(out_col, F.coalesce(F.last("_v", ignorenulls=True).over(within), F.col("_start")))
            .drop("_v", "_start"))
