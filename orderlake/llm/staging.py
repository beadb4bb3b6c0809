"""Results that several later steps read, written once to the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import scratch_path

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL = "1m"


def keep_batches_small(spark: SparkSession) -> None:
    """Hand texts to Python in small batches from now on in this session.

    For results that the caller writes: the setting counts when they run.  Executors keep the memory that
    their largest batches needed.
    """
    spark.conf.set(_BATCH_BYTES, _SMALL)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in small batches within the block, so that long ones need little memory."""
    before = spark.conf.get(_BATCH_BYTES)
    keep_batches_small(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it back.

    Unlike a cached table it survives lost executors, and it is computed once.
    """
    path = scratch_path(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
