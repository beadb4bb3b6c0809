"""Read the raw retail tables from a folder of Parquet files.

Each table is read with its declared schema, never an inferred one, so a
file that drifts from the model fails at read time instead of producing
silently different types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of one raw table under a folder of `<name>.parquet` files."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def files_digest(spark: SparkSession, base_dir: str, *names: str) -> int:
    """A number that changes when files of the tables are added, replaced or removed; reads no content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(base_dir, name) for name in names]))
    return files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]


class RawTables:
    """Lazy handles on every raw table of one folder.

    `RawTables(spark, base_dir).order_details` reads nothing until an action
    runs; Catalyst then prunes columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.base_dir, name)
        raise AttributeError(name)
