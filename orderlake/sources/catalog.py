"""Tables in the Spark catalog: namespaces, typed tables, stored results.

Typed tables are created from the declared schemas, never inferred.
Stored results (dimensions, facts, cubes) replace their previous version
whole.  Writes that must be all-or-nothing stage the data first and only
then touch the target.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import TYPED_SCHEMAS
from orderlake.operators.ingest import Loaded
from orderlake.session import cut_lineage, scratch_path, staged


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a namespace if absent, optionally at an explicit (shared) location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def open_namespace(spark: SparkSession, database: str) -> str:
    """Create a namespace if absent, where the catalog can keep it, and return its name.

    A lasting catalog uses its own warehouse.  An in-memory catalog forgets its tables with the
    session, so there the files go to a fresh folder that no earlier session has filled.
    """
    if not spark.catalog.databaseExists(database):
        lasting = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        create_namespace(spark, database, None if lasting else
                         os.path.join(scratch_path(spark, "warehouse"), f"{database}.db"))
    return database


def folder_namespace(purpose: str, base_dir: str) -> str:
    """Name of the namespace for one purpose and input folder, so that folders never mix."""
    return f"{purpose}_{zlib.crc32(base_dir.encode()):08x}"


def create_typed_table(spark: SparkSession, database: str, table: str,
                       schema_name: str | None = None) -> None:
    """Create an empty Parquet table with a declared model schema, if absent."""
    ddl = TYPED_SCHEMAS[schema_name or table]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(database + '.' + table)} ({ddl}) USING parquet")


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a table's rows and schema with a result, and return the stored table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def store_table_from(df: DataFrame, name: str, source: str) -> DataFrame:
    """As `store_table`, noting what the rows were made from (see `is_stored_from`).

    Each result has a folder of its own in the namespace, so results returned before stay readable when
    the name goes to a new one.  Old folders are left to whoever cleans the warehouse.
    """
    spark = df.sparkSession
    database, table = name.rsplit(".", 1)
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{table}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").format("parquet").option("path", folder).saveAsTable(name)
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ('source' = :source)", args={"source": source})
    return spark.table(name)


def is_stored_from(spark: SparkSession, name: str, source: str) -> bool:
    """Whether the table exists and was completely stored from `source`."""
    if not spark.catalog.tableExists(name):
        return False
    noted = spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").filter("key = 'source'").first()
    return noted is not None and noted["value"] == source


def insert_named(rows: DataFrame, table: str, replace: bool = False) -> None:
    """Append rows to a table by column name, or replace all it holds; columns that they lack become null."""
    stored = rows.sparkSession.table(table).schema
    (rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in stored]).write.insertInto(table, overwrite=replace))


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Snapshot a result as a new table; fails if the table already exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def drop_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop each table if present (Spark drops one table per statement)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {quote(database)}")


def list_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Stored columns with 1-based positions and Spark SQL type names.

    Catalog metadata is small (one row per column) and is read by the
    driver, as every catalog listing is.
    """
    rows = []
    for table in tables:
        for pos, column in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, column.name, pos, column.dataType))
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, position INT, data_type STRING")


def write_loaded(loaded: Loaded, table: str, quarantine_table: str,
                 refuse_existing_keys: list[str] | None = None) -> DataFrame:
    """Write a loading job's accepted rows and quarantine.

    The checked rows are stored once in the shared checkpoint folder, and both
    outputs are selected from them.  With
    `refuse_existing_keys`, rows whose key is already stored are recorded
    in the quarantine by key with rule 'key_exists' instead of being
    appended, so a
    repeated run leaves the table unchanged.  The quarantine table holds the
    rejects of the latest run.
    """
    spark = loaded.ruled.sparkSession
    loaded = loaded._replace(ruled=staged(loaded.ruled, "loaded"))
    accepted, quarantine = loaded.accepted, loaded.quarantine
    if refuse_existing_keys and spark.catalog.tableExists(table):
        stored = spark.table(table).select(*refuse_existing_keys).distinct()
        clash = accepted.join(stored, refuse_existing_keys, "left_semi")
        accepted = accepted.join(stored, refuse_existing_keys, "left_anti")
        # Materialised before the append, or the rows just stored would clash with themselves.
        clashes = cut_lineage(clash.select(*[F.col(k).cast(quarantine.schema[k].dataType)
                                             for k in refuse_existing_keys],
                                           F.lit("key_exists").alias("rule")))
        quarantine = quarantine.unionByName(clashes, allowMissingColumns=True)
        accepted.write.mode("append").insertInto(table)
    elif spark.catalog.tableExists(table):
        accepted.write.insertInto(table, overwrite=True)
    else:
        accepted.write.mode("overwrite").format("parquet").saveAsTable(table)
    quarantine.write.mode("overwrite").format("parquet").saveAsTable(quarantine_table)
    return spark.table(table)


class BatchRefused(RuntimeError):
    """Raised when a checked append finds violations; nothing was written."""

    def __init__(self, violations: DataFrame):
        super().__init__("batch breaks the table's constraints; nothing was written")
        self.violations = violations


def checked_append(batch: DataFrame, table: str, violations: DataFrame) -> None:
    """Append `batch` whole, or raise `BatchRefused` and write nothing.

    Pass a batch materialised once (see `orderlake.session.cut_lineage`) so
    the rows checked are exactly the rows written.  A single Parquet append
    commits all its files or none.
    """
    if violations.take(1):
        raise BatchRefused(violations)
    batch.write.mode("append").insertInto(table)
