"""Relational databases through JDBC: parallel reads, replace-whole writes.

Rows move between executors and the database directly; nothing passes
through the driver.  A table is replaced by writing a staging table first
and then swapping names in one database transaction, so readers see either
the old table or the new one, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table, split into parallel range scans on a numeric column."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)


def _execute_in_transaction(spark: SparkSession, url: str, properties: dict,
                            statements: list[str]) -> None:
    """Run DDL statements in one transaction with the JDBC driver Spark already loaded."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  num_partitions: int | None = None) -> None:
    """Replace a database table with `df`'s rows and columns, atomically for readers.

    Executors insert into `<table>_staging` in parallel (batched inserts,
    at most `num_partitions` connections); a single transaction then drops
    the old table and renames the staging table.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, staging, mode="overwrite", properties=props)
    _execute_in_transaction(spark=df.sparkSession, url=url, properties=props, statements=[
        f"DROP TABLE IF EXISTS {table}",
        f"ALTER TABLE {staging} RENAME TO {table}",
    ])


def export_and_read_back(df: DataFrame, url: str, table: str,
                         properties: dict | None = None) -> DataFrame:
    """Replace the database table with `df`, then read it back through the connection."""
    replace_table(df, url, table, properties)
    return read_table(df.sparkSession, url, table, properties).select(*df.columns)
