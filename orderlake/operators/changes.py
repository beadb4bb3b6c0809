"""Row changes as bulk transforms, and merging the customer change feed.

Parquet tables have no UPDATE or DELETE, so each change takes a table as a
DataFrame and returns its next version; the caller writes that version to a
new location.  The customer feed is merged in event order with windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import rtrim_blanks
from orderlake.model import TYPED_SCHEMAS, column_names
from orderlake.operators.ingest import first_rule, length_rules, not_null_rules
from orderlake.operators.sequence import carried_last, number_rows
from orderlake.session import cut_lineage

CUSTOMER_COLUMNS = column_names(TYPED_SCHEMAS["customers"])
VALID_OPS = ("insert", "update", "delete")


# --- Bulk row changes --------------------------------------------------------

def insert_named(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that give some columns by name; the others become null."""
    typed = rows.select(*[F.col(c).cast(table.schema[c].dataType).alias(c) for c in rows.columns])
    return table.unionByName(typed, allowMissingColumns=True)


def insert_positional(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows giving every column in the table's order."""
    if len(rows.columns) != len(table.columns):
        raise ValueError("positional insert needs one value per table column")
    renamed = rows.toDF(*table.columns)
    return table.union(renamed.select(*[F.col(f.name).cast(f.dataType) for f in table.schema]))


def update_where(table: DataFrame, column: str, value, predicate: Column) -> DataFrame:
    """Set `column` to `value` where `predicate` is true; a null predicate keeps the row."""
    new = F.lit(value).cast(table.schema[column].dataType)
    return table.withColumn(column, F.when(F.coalesce(predicate, F.lit(False)), new)
                            .otherwise(F.col(column)))


def update_relative(table: DataFrame, key: str, column: str, deltas: DataFrame,
                    delta_col: str = "delta") -> DataFrame:
    """Subtract per-key amounts from a column; amounts for one key are summed first."""
    summed = deltas.groupBy(key).agg(F.sum(delta_col).alias("_delta"))
    joined = table.join(summed, key, "left")
    return joined.withColumn(
        column, (F.col(column) - F.coalesce(F.col("_delta"), F.lit(0)))
        .cast(table.schema[column].dataType)).drop("_delta").select(*table.columns)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where `predicate` is true; rows where it is null stay."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def blocked_deletes(parent: DataFrame, predicate: Column, key: str, child: DataFrame,
                    child_key: str) -> DataFrame:
    """Rows a delete would remove that a child row still refers to."""
    doomed = parent.filter(F.coalesce(predicate, F.lit(False))).select(key)
    refs = child.select(F.col(child_key).alias(key)).filter(F.col(key).isNotNull())
    return doomed.join(refs, key, "left_semi")


def next_keys(existing: DataFrame, key: str, rows: DataFrame, order_col: str) -> DataFrame:
    """Number new rows max(key)+1, max(key)+2, ... in `order_col` order, with no gaps."""
    base = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0))
    return number_rows(rows, order_col, F.lit(True), base, key)


# --- Customer change feed ----------------------------------------------------

def normalised_changes(changes: DataFrame) -> DataFrame:
    """Feed rows delivered once, op trimmed and lower-cased, key right-trimmed."""
    return (changes.distinct()
            .withColumn("op", F.lower(F.trim(F.col("op"))))
            .withColumn("customerid", rtrim_blanks("customerid")))


def decided_changes(customers: DataFrame, changes: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every change of a valid kind with the `reason` for refusing it, null when it is applied.

    Whether a customer exists before a change depends only on the last valid insert or unblocked
    delete before it, or else on the starting table: updates and refused changes keep it as it is.
    """
    ordered = (order_headers.select(rtrim_blanks("customerid").alias("customerid")).distinct()
               .withColumn("blocked", F.lit(True)))
    present = customers.select("customerid").distinct().withColumn("present", F.lit(True))
    rules = not_null_rules("customers") + length_rules("customers")
    feed = (normalised_changes(changes).filter(F.col("op").isin(*VALID_OPS))
            .join(ordered, "customerid", "left").join(present, "customerid", "left")
            .withColumns({"day": F.to_date("changed_at"), "bad": first_rule(rules)}))
    op = F.col("op")
    leaves = (F.when((op == "insert") & F.col("bad").isNull(), F.lit(True))
              .when((op == "delete") & F.col("blocked").isNull(), F.lit(False)))
    exists = F.coalesce("exists", "present", F.lit(False))
    return (carried_last(feed, "customerid", "day", ["changed_at", "change_id"], leaves, "exists")
            .withColumn("reason", F.when((op == "insert") & exists, "insert_existing_key")
                        .when((op != "insert") & ~exists, F.concat(op, F.lit("_missing_key")))
                        .when(op != "delete", F.col("bad"))
                        .when(F.col("blocked"), "delete_blocked"))
            .select(*CUSTOMER_COLUMNS, "op", "change_id", "changed_at", "reason"))


def apply_customer_changes(customers: DataFrame, changes: DataFrame,
                           order_headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the change feed into typed customers; returns (table, quarantine).

    Changes apply per key in (changed_at, change_id) order.  Inserts of an
    existing key, updates and deletes of an absent key, deletes of a key
    that orders still use, and rows breaking the null or length rules are
    refused into the quarantine with a reason; unknown ops are quarantined
    as 'invalid_op'.
    """
    decided = cut_lineage(decided_changes(customers, changes, order_headers))
    newest = (decided.filter(F.col("reason").isNull()).groupBy("customerid")
              .agg(F.max_by(F.struct("op", *CUSTOMER_COLUMNS[1:]), F.struct("changed_at", "change_id"))
                   .alias("row")).select("customerid", "row.*"))
    table = (customers.select(*CUSTOMER_COLUMNS).join(newest, "customerid", "left_anti")
             .unionByName(newest.filter("op <> 'delete'").select(*CUSTOMER_COLUMNS)))
    invalid = (normalised_changes(changes).filter(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull())
               .withColumn("reason", F.lit("invalid_op")))
    refused = decided.filter(F.col("reason").isNotNull()).unionByName(invalid)
    return table, refused.select("change_id", "customerid", "reason")


def customer_history(customers: DataFrame, changes: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every version of a customer's name, region and city, and when it held.

    A starting row is version 1 without a begin.  An applied insert starts a version, and so does an
    applied update that changes one of the three values.  A version ends with the next one or when
    the customer is deleted.
    """
    values = ["companyname", "region", "city"]
    start = customers.select("customerid", *values).withColumns({
        "op": F.lit("start"), "changed_at": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("bigint")})
    applied = decided_changes(customers, changes, order_headers).filter(F.col("reason").isNull())
    events = start.unionByName(applied.select(*start.columns))
    in_order = Window.partitionBy("customerid").orderBy("changed_at", "change_id")
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(in_order))
    turns = events.withColumn("same", same).filter((F.col("op") != "update") | ~F.col("same"))
    return (turns.withColumns({
                "valid_to": F.lead("changed_at").over(in_order),
                "version": F.count(F.when(F.col("op") != "delete", 1)).over(
                    in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")})
            .filter("op <> 'delete'")
            .select("customerid", "version", *values, F.col("changed_at").alias("valid_from"), "valid_to"))


def orders_with_customer_then(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the version of its customer that held at the start of the order date."""
    values = ["version", "companyname", "region", "city"]
    begins = history.select("customerid", F.col("valid_from").alias("at"), F.col("version").alias("place"),
                            F.struct(*values, "valid_to").alias("then"))
    asked = orders.select("orderid", "customerid", "orderdate", F.col("orderdate").cast("timestamp").alias("at"),
                          F.lit(2**31 - 1).alias("place"))
    both = begins.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    found = carried_last(both, "customerid", "day", ["at", "place"], F.col("then"), "found").filter("place = 2147483647")
    holds = F.col("at").isNotNull() & (F.col("found.valid_to").isNull() | (F.col("found.valid_to") > F.col("at")))
    return found.select("orderid", "customerid", "orderdate",
                        *[F.when(holds, F.col(f"found.{v}")).alias(v) for v in values])
