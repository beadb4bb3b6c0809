"""Star-schema and cube queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cubes, star
from orderlake.operators.ingest import ingest_customers
from orderlake.operators.versions import order_dim
from orderlake.session import cut_lineage, scratch_path
from orderlake.sources.catalog import create_namespace, store_table_from
from orderlake.sources.files import write_partitioned
from orderlake.sources.raw import RawTables


def fact_of(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return star.orderline_fact(raw.order_headers, raw.order_details)


def cube_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return cubes.activity_cube(fact_of(spark, base_dir))


def build_orderline_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct order line with its order's customer and order date."""
    return fact_of(spark, base_dir)


def build_customer_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension over the typed (loaded and checked) customers."""
    return star.customer_dim(ingest_customers(RawTables(spark, base_dir).customers).accepted)


def build_order_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dimension from each order's latest exported version."""
    return order_dim(RawTables(spark, base_dir).order_headers)


def build_product_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension over every catalog row."""
    return star.product_dim(RawTables(spark, base_dir).products)


def star_integrity(spark: SparkSession, base_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Fact key and dimension reference breaches of the star schema; `fact` may be a stored one.

    Only the dimensions' keys take part.  The order dimension's keys are
    exactly the distinct order ids of the exports (one row per order), so
    they come from a plain distinct instead of a second latest-version pass.
    """
    raw = RawTables(spark, base_dir)
    return star.star_integrity(
        fact_of(spark, base_dir) if fact is None else fact,
        build_customer_dim(spark, base_dir).select("customerid"),
        raw.order_headers.select("orderid").distinct(),
        raw.products.select("productid"))


def build_activity_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per year, month, client and product."""
    return cube_of(spark, base_dir)


def build_price_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct year-month, price band, price and quantity with one line's value."""
    return cubes.price_cube(fact_of(spark, base_dir))


def busiest_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two months of the year with the most order lines, all years pooled."""
    rolled = cubes.cube_rollup(cube_of(spark, base_dir), ["month"])
    return cubes.top_groups(rolled, 2, "sum", ["month"])


def top_month_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three (month, client) pairs with the most order lines overall."""
    rolled = cubes.cube_rollup(cube_of(spark, base_dir), ["month", "client"])
    return cubes.top_groups(rolled, 3, "sum", ["month", "client"])


def activity_rollup_year_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity cube rolled up to lines per year and product."""
    return cubes.cube_rollup(cube_of(spark, base_dir), ["year", "product"])


def price_band_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and line value per price band."""
    raw = RawTables(spark, base_dir)
    return cubes.price_band_lines(star.lines_of_orders(raw.order_headers, raw.order_details))


def monthly_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per month of the year, client and product, years pooled."""
    fact = fact_of(spark, base_dir)
    return (fact.groupBy(F.month("orderdate").alias("month"),
                         F.col("customerid").alias("client"),
                         F.col("productid").alias("product"))
            .agg(F.count(F.lit(1)).alias("howmany")))


def monthly_lines_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """As monthly_lines, but products sharing a name merge into one group."""
    fact = fact_of(spark, base_dir)
    names = RawTables(spark, base_dir).products.select("productid", "productname")
    return (fact.join(names, "productid", "inner")
            .groupBy(F.month("orderdate").alias("month"),
                     F.col("customerid").alias("client"),
                     F.col("productname").alias("product"))
            .agg(F.count(F.lit(1)).alias("howmany")))


def refresh_activity_cube(spark: SparkSession, base_dir: str,
                          cutoff: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """A cube built from versions before `cutoff`, refreshed with the later ones."""
    raw = RawTables(spark, base_dir)
    headers = raw.order_headers
    before = headers.filter(F.col("extracted_at") < F.lit(cutoff).cast("timestamp"))
    start = cubes.activity_cube(star.orderline_fact(before, raw.order_details))
    return cubes.refresh_activity_cube(start, headers, raw.order_details, cutoff)


def write_fact_partitioned(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by order year and month, then read the folder back.

    Only the partitions this run produces are replaced.  Without `out_dir`
    the folder is a fresh one under the session's shared checkpoint folder.
    """
    target = out_dir or scratch_path(spark, "orderline_fact")
    fact = fact_of(spark, base_dir)
    dated = fact.withColumn("year", F.year("orderdate")).withColumn("month", F.month("orderdate"))
    write_partitioned(dated, target, ["year", "month"])
    return spark.read.parquet(target)


def export_activity_cube(spark: SparkSession, base_dir: str, url: str,
                         properties: dict | None = None,
                         table: str = "productivity") -> DataFrame:
    """Replace the database table with the activity cube and read it back."""
    from orderlake.sources.jdbc import export_and_read_back

    return export_and_read_back(cube_of(spark, base_dir), url, table, properties)


def store_star(spark: SparkSession, database: str, source: str, customers: DataFrame,
               orders: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Replace the three dimensions, the fact and both cubes in one namespace.

    The fact is written before the cubes, which read the stored copy, so the lines are joined once.
    Returns the breaches of the star's keys and references (none when they hold).
    """
    dims = {"customer_dim": (customers, "customerid"), "order_dim": (orders, "orderid"),
            "product_dim": (products, "productid")}
    stored = {name: store_table_from(rows, f"{database}.{name}", source)
              for name, (rows, _) in dims.items()}
    fact = store_table_from(fact, f"{database}.orderline_fact", source)
    store_table_from(cubes.activity_cube(fact), f"{database}.productivity", source)
    store_table_from(cubes.price_cube(fact), f"{database}.salesprice", source)
    report = star.star_integrity(fact, *stored.values())
    for name, (_, key) in dims.items():
        report = report.unionByName(star.key_breaches(stored[name], key, name))
    return report


def store_star_schema(spark: SparkSession, base_dir: str, database: str = "analytics",
                      location: str | None = None) -> DataFrame:
    """Store the star of the raw tables in one namespace and return its breaches."""
    create_namespace(spark, database, location)
    return store_star(spark, database, base_dir, build_customer_dim(spark, base_dir),
                      build_order_dim(spark, base_dir), build_product_dim(spark, base_dir),
                      fact_of(spark, base_dir))


#: Log of a stored cube's refreshes, in the cube's folder: a row when the changed months of a cutoff
#: are staged, and one when they have been applied.
CUBE_STATE = "_refresh_state"


def _log_refresh(spark: SparkSession, cube_dir: str, cutoff, stage: str | None) -> None:
    (spark.createDataFrame([(cutoff, stage)], "cutoff TIMESTAMP, stage STRING").coalesce(1)
     .write.mode("append").parquet(f"{cube_dir}/{CUBE_STATE}"))


def stored_cube(spark: SparkSession, cube_dir: str, with_empty: bool = False) -> DataFrame:
    """The activity cube of a folder.

    A refresh stores groups that have become empty with a count of 0, so that a month without any
    line left is replaced too; they are left out here.
    """
    cube = spark.read.schema("client STRING, product BIGINT, howmany BIGINT, year INT, month INT") \
        .parquet(cube_dir).select(*cubes.CUBE_KEYS, "howmany")
    return cube if with_empty else cube.filter("howmany <> 0")


def store_activity_cube(spark: SparkSession, base_dir: str, cube_dir: str,
                        cutoff: str | None = None) -> None:
    """Store the activity cube partitioned by (year, month), with its cutoff.

    With `cutoff`, only order versions extracted before it are used, so a
    later refresh can take in the rest.
    """
    raw = RawTables(spark, base_dir)
    headers = raw.order_headers
    if cutoff is not None:
        headers = headers.filter(F.coalesce(
            F.col("extracted_at") < F.lit(cutoff).cast("timestamp"), F.lit(True)))
    cube = cubes.activity_cube(star.orderline_fact(headers, raw.order_details))
    write_partitioned(cube, cube_dir, ["year", "month"])
    _log_refresh(spark, cube_dir, headers.agg(F.max("extracted_at")).first()[0], None)


def _apply_staged(spark: SparkSession, cube_dir: str):
    """Replace the months of a stage that is not applied yet; returns the cube's cutoff."""
    log = spark.read.schema("cutoff TIMESTAMP, stage STRING").parquet(f"{cube_dir}/{CUBE_STATE}")
    cutoff = log.filter("stage is null").agg(F.max("cutoff")).first()[0]
    open_stages = log.filter("stage is not null")
    if cutoff is not None:
        open_stages = open_stages.filter(F.col("cutoff") > F.lit(cutoff))
    staged = open_stages.orderBy("cutoff").first()
    if staged is None:
        return cutoff
    write_partitioned(spark.read.parquet(staged["stage"]), cube_dir, ["year", "month"])
    _log_refresh(spark, cube_dir, staged["cutoff"], None)
    return staged["cutoff"]


def refresh_stored_cube(spark: SparkSession, base_dir: str, cube_dir: str,
                        staging_dir: str) -> DataFrame:
    """Refresh a stored cube from versions extracted after its recorded cutoff.

    Only the (year, month) partitions holding a changed group are rewritten.  They are first written
    to a fresh staging folder, which the cube's log then names.  A run that stops while replacing
    partitions is finished by the next one from that stage, before it looks for newer versions, so
    no change is counted twice.
    """
    raw = RawTables(spark, base_dir)
    cutoff = _apply_staged(spark, cube_dir)
    newest = raw.order_headers.agg(F.max("extracted_at")).first()[0]
    if newest is None or (cutoff is not None and newest <= cutoff):
        return stored_cube(spark, cube_dir)
    is_new = F.lit(True) if cutoff is None else F.coalesce(
        F.col("extracted_at") > F.lit(cutoff), F.lit(False))
    delta = cut_lineage(cubes.cube_deltas(raw.order_headers, raw.order_details, is_new))
    touched = delta.select(F.col("year").alias("_t_year"), F.col("month").alias("_t_month")).distinct()
    affected = stored_cube(spark, cube_dir, with_empty=True).join(
        touched, [F.col("year").eqNullSafe(F.col("_t_year")),
                  F.col("month").eqNullSafe(F.col("_t_month"))], "left_semi")
    stage = f"{staging_dir}/{uuid.uuid4().hex}"
    cubes.merge_deltas(affected, delta, keep_empty=True).write.parquet(stage)
    _log_refresh(spark, cube_dir, newest, stage)
    _apply_staged(spark, cube_dir)
    return stored_cube(spark, cube_dir)
