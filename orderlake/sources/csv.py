"""Comma-separated files into typed tables.

Files are read with a header and every column as text, so nothing is
guessed: an all-digit postal code keeps its leading zero and the text
`NULL` stays text.  Header names are lower-cased and columns are then
matched to the table by name, never by position.  Conversion to the
table's types happens after the text has been checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.columns import bad_export_datetime, decode_hex_photo
from orderlake.model import PRIMARY_KEYS, RAW_SCHEMAS, TYPED_SCHEMAS
from orderlake.operators import ingest
from orderlake.session import cut_lineage
from orderlake.sources.catalog import BatchRefused, checked_append, create_typed_table, store_table, write_loaded

# Marker the exporting tool writes for a missing value; empty fields are missing too.
CSV_NULL_MARKER = "NA"


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV files with a header, all values as text, headers lower-cased.

    With `columns`, the result has exactly those columns in that order,
    matched by lower-cased name; a missing column is an error.  A quoted
    field may hold doubled quotes and line breaks, so one task reads a file.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("nullValue", CSV_NULL_MARKER).option("mode", "PERMISSIVE")
          .option("encoding", "UTF-8").option("multiLine", True)
          .option("quote", '"').option("escape", '"').csv(path))
    df = lowercase_headers(df)
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return df.select(*columns)


def _converted(field: T.StructField) -> Column:
    """A text column in the type of `field`; null where the type can't hold the text."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.to_date(F.try_to_timestamp(column))
    if isinstance(field.dataType, T.BinaryType):
        return decode_hex_photo(column)
    if isinstance(field.dataType, T.StringType):
        return column
    number = column.try_cast(field.dataType)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.abs(number) < float("inf"), number)  # NaN counts as greater than infinity
    return number


def coerce_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns to a table's types by name.

    Text that its type can't hold becomes null, so find it first with `unreadable_values`.  Text in the
    export's date-time form becomes a date.
    """
    return df.select(*[_converted(f).alias(f.name) for f in schema.fields])


def unreadable_values(schema: T.StructType, export_dates: tuple[str, ...] = ()) -> Column:
    """Per row of text columns, those that the types of `schema` can't hold: an array of column and text.

    Text in `export_dates` must be a real date in the export's date-time form, whatever its type.  Photos
    are never listed, as one that can't be decoded only becomes null.
    """
    bad = {f.name: F.col(f.name).isNotNull() & _converted(f).isNull()
           for f in schema.fields if not isinstance(f.dataType, (T.StringType, T.BinaryType))}
    bad |= {name: bad_export_datetime(name) for name in export_dates}
    found = [F.when(is_bad, F.struct(F.lit(name).alias("column"), F.col(name).alias("text"))) for name, is_bad in bad.items()]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<struct<column:string,text:string>>")


def bulk_load(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Append a CSV file to the catalog table of the same shape, converting by column name.

    Returns the rows appended.  A file with a value that its column can't hold, or with a null, repeated
    or already stored key, is refused whole with `BatchRefused`.  Other rules belong to the loading jobs
    in `orderlake.operators.ingest`.
    """
    target = spark.table(table)
    text = cut_lineage(read_csv_text(spark, path, target.columns))
    unreadable = text.withColumn("unreadable", unreadable_values(target.schema)).filter(F.size("unreadable") > 0)
    if unreadable.take(1):
        raise BatchRefused(unreadable)
    rows = coerce_to_schema(text, target.schema)
    key = PRIMARY_KEYS.get(table.split(".")[-1])
    if key:
        stored = target.select(*key).withColumn("_n", F.lit(0))
        clash = (stored.unionByName(rows.select(*key).withColumn("_n", F.lit(1)))
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.sum("_n").alias("new"))
                 .filter((F.col("new") > 0) & ((F.col("rows") > 1)
                                               | reduce(Column.__or__, [F.col(k).isNull() for k in key]))))
        checked_append(rows, table, clash)
    else:
        rows.write.mode("append").insertInto(table)
    return rows


def _read_file(spark: SparkSession, folder: str, raw_name: str, database: str, table: str) -> DataFrame:
    """A table's CSV files as stored text, with the `unreadable` values of each row.

    The text is stored because its rows are counted, sorted out, loaded and checked by child tables.
    """
    schema = spark.createDataFrame([], RAW_SCHEMAS[raw_name]).schema
    typed = spark.createDataFrame([], TYPED_SCHEMAS[table]).schema
    dates = tuple(f.name for f in typed if isinstance(f.dataType, T.DateType)
                  and isinstance(schema[f.name].dataType, T.StringType))
    text = read_csv_text(spark, f"{folder}/{raw_name}", schema.names)
    return store_table(text.withColumn("unreadable", unreadable_values(schema, dates)), f"{database}.{table}_text")


def load_model_files(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Load the five model tables from a folder of CSV files, parents before children.

    `folder` holds a file or a folder of files for each raw table, named like it.  Rows with a value that its
    column can't hold go to `<table>_unreadable`; the others load as if the files held only them.  Rows
    that break a rule of the model, or whose key is stored already, go to `<table>_quarantine`.

    Returns a row per table: table_name, rows in its files, unreadable ones, and loaded, the rows that the
    typed table holds afterwards.
    """
    raw_names = {t: "order_headers" if t == "orders" else t for t in TYPED_SCHEMAS}
    files = {t: _read_file(spark, folder, raw, database, t) for t, raw in raw_names.items()}
    rows = {t: coerce_to_schema(files[t].filter(F.size("unreadable") == 0),
                                spark.createDataFrame([], RAW_SCHEMAS[raw]).schema) for t, raw in raw_names.items()}
    jobs = {
        "customers": lambda: ingest.ingest_customers(rows["customers"]),
        "employees": lambda: ingest.ingest_employees(rows["employees"]),
        "products": lambda: ingest.ingest_products(rows["products"]),
        "orders": lambda: ingest.ingest_order_headers(rows["orders"], rows["customers"], rows["employees"]),
        "order_details": lambda: ingest.ingest_order_details(rows["order_details"], rows["orders"], rows["products"]),
    }
    report = None
    for table, job in jobs.items():
        store_table(files[table].filter(F.size("unreadable") > 0), f"{database}.{table}_unreadable")
        create_typed_table(spark, database, table)
        loaded = write_loaded(job(), f"{database}.{table}", f"{database}.{table}_quarantine",
                              refuse_existing_keys=PRIMARY_KEYS[raw_names[table]])
        counts = files[table].agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.size("unreadable") > 0).alias("unreadable"))
        line = counts.select(F.lit(table).alias("table_name"), "*", loaded.agg(F.count(F.lit(1))).scalar().alias("loaded"))
        report = line if report is None else report.unionByName(line)
    return report
