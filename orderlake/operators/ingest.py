"""Loading jobs: raw rows in, typed rows and a quarantine out.

Every job returns a `Loaded` with two results.  `accepted` has the typed
table's schema; `quarantine` holds each rejected row as read plus the `rule`
it broke (the first one, in the order the rules are listed).  Both select from
the same rows, so a job that writes both should store these first (see
`orderlake.sources.catalog.write_loaded`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    bad_export_datetime,
    decode_hex_photo,
    export_datetime_to_date,
    money,
    out_of_smallint_range,
    rtrim_blanks,
    too_long,
)
from orderlake.model import NOT_NULL, SMALLINT_COLUMNS, TEXT_LENGTHS, TYPED_SCHEMAS, column_names
from orderlake.operators.skew import salted_left_join
from orderlake.operators.versions import current_orders, without_copies
from orderlake.session import gathered


class Loaded(NamedTuple):
    """Every distinct row as read with the `rule` it broke, or null, and the typed table's columns."""

    ruled: DataFrame
    typed: list[Column]

    @property
    def accepted(self) -> DataFrame:
        return self.ruled.filter(F.col("rule").isNull()).select(*self.typed)

    @property
    def quarantine(self) -> DataFrame:
        return self.ruled.filter(F.col("rule").isNotNull())


def first_rule(rules: list[tuple[Column, str]]) -> Column:
    """Name of the first rule whose condition holds, or null when none does."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in rules])


def not_null_rules(table: str, columns: list[str] | None = None) -> list[tuple[Column, str]]:
    cols = columns if columns is not None else NOT_NULL[table]
    return [(F.col(c).isNull(), f"not_null:{c}") for c in cols]


def length_rules(table: str) -> list[tuple[Column, str]]:
    return [(too_long(c, n), f"too_long:{c}") for c, n in TEXT_LENGTHS[table].items()]


def range_rules(table: str) -> list[tuple[Column, str]]:
    return [(out_of_smallint_range(c), f"out_of_range:{c}") for c in SMALLINT_COLUMNS[table]]


def amount_rules(*columns: str) -> list[tuple[Column, str]]:
    """Amounts that do not fit the model's decimals."""
    return [(F.col(c).isNotNull() & money(c).isNull(), f"out_of_range:{c}") for c in columns]


def _ruled(rows: DataFrame, rules: list[tuple[Column, str]], key: list[str], columns: list[str]) -> DataFrame:
    """`columns` and the first rule that each row breaks; last, a key may be held by one passing row only.

    `rows` must already be distinct, and the rows of a key's first column together.
    """
    ruled = rows.withColumn("rule", first_rule(rules))
    passing = F.count_if(F.col("rule").isNull()).over(Window.partitionBy(*key))
    return (ruled.withColumn("_passing", passing)
            .withColumn("rule", F.coalesce("rule", F.when(F.col("_passing") > 1, F.lit("duplicate_key"))))
            .select(*columns, "rule"))


def _with_money(columns: list[str], *amounts: str) -> list[Column]:
    return [money(c).alias(c) if c in amounts else F.col(c) for c in columns]


def ingest_customers(customers: DataFrame) -> Loaded:
    """Customers with a trimmed unique key, all text kept exactly as read.

    Exact repeats count once.  A row is rejected for a null key or company
    name or any over-long value; a key still held by several distinct rows
    rejects them all.
    """
    cols = column_names(TYPED_SCHEMAS["customers"])
    rows = without_copies(customers.select(*cols).withColumn("customerid", rtrim_blanks("customerid")), "customerid")
    rules = not_null_rules("customers") + length_rules("customers")
    return Loaded(_ruled(rows, rules, ["customerid"], cols), [F.col(c) for c in cols])


def ingest_employees(employees: DataFrame) -> Loaded:
    """Employees with parsed dates and decoded photos.

    Dates that are not real calendar dates reject the row; an unreadable
    photo only becomes null.  `reportsto` is kept even when it matches nobody.
    """
    raw_cols = column_names(TYPED_SCHEMAS["employees"])
    rows = without_copies(employees.select(*raw_cols), "employeeid")
    rules = (not_null_rules("employees") + length_rules("employees")
             + [(bad_export_datetime("birthdate"), "bad_date:birthdate"),
                (bad_export_datetime("hiredate"), "bad_date:hiredate")])
    return Loaded(_ruled(rows, rules, ["employeeid"], raw_cols), [
        export_datetime_to_date(c).alias(c) if c in ("birthdate", "hiredate")
        else decode_hex_photo(c).alias(c) if c == "photo"
        else F.col(c)
        for c in raw_cols])


def ingest_products(products: DataFrame) -> Loaded:
    """Catalog rows with money as decimal(12,2); names kept exactly."""
    cols = column_names(TYPED_SCHEMAS["products"])
    rows = without_copies(products.select(*cols), "productid")
    rules = (not_null_rules("products")
             + [(~F.col("discontinued").isin(0, 1), "bad_flag:discontinued")]
             + length_rules("products") + range_rules("products") + amount_rules("unitprice"))
    return Loaded(_ruled(rows, rules, ["productid"], cols), _with_money(cols, "unitprice"))


def _flag_known(df: DataFrame, column: str, parent_keys: DataFrame, flag: str,
                counted: DataFrame | None = None) -> DataFrame:
    """Add a boolean `flag`: true when `column` has a match among the parent keys.

    The parent side is reduced to distinct keys, so the join never
    multiplies rows.  Where a key can be hot (one customer placing many
    orders), `counted` is a raw table to find hot keys in, and their rows
    are spread over several tasks.
    """
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(column)).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = df.join(keys, column, "left") if counted is None \
        else salted_left_join(df, keys, column, counted=counted)
    return (joined
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def ingest_order_headers(order_headers: DataFrame, customers: DataFrame,
                         employees: DataFrame) -> Loaded:
    """Each order's latest version, typed, with customer and employee checked.

    Older versions are neither output nor errors.  Null customer, employee,
    dates and shipper are allowed.
    """
    cols = column_names(TYPED_SCHEMAS["orders"])
    latest = current_orders(order_headers.select(*cols))
    cust_keys = customers.select(rtrim_blanks("customerid").alias("customerid"))
    emp_keys = employees.select("employeeid")
    flagged = _flag_known(_flag_known(latest, "customerid", cust_keys, "_cust_ok",
                                      counted=order_headers),
                          "employeeid", emp_keys, "_emp_ok")
    rule = first_rule([
        (F.col("customerid").isNotNull() & ~F.col("_cust_ok"), "unknown_customer"),
        (F.col("employeeid").isNotNull() & ~F.col("_emp_ok"), "unknown_employee"),
        (out_of_smallint_range("shipvia"), "out_of_range:shipvia"),
        *amount_rules("freight"),
    ])
    return Loaded(flagged.select(*cols, rule.alias("rule")), _with_money(cols, "freight"))


def ingest_order_details(order_details: DataFrame, order_headers: DataFrame,
                         products: DataFrame) -> Loaded:
    """Distinct order lines, typed, with references and the composite key enforced.

    Zero and negative quantities pass.
    """
    cols = column_names(TYPED_SCHEMAS["order_details"])
    rules = (not_null_rules("order_details", ["unitprice", "quantity", "discount"])
             + range_rules("order_details") + amount_rules("unitprice", "discount"))
    # Lines with one key have their references in common, so keys can be checked first, in the same order of rows.
    ruled = _ruled(without_copies(order_details.select(*cols), "orderid"), rules, ["orderid", "productid"], cols)
    orders = gathered(order_headers.select("orderid"), "orderid")
    flagged = _flag_known(_flag_known(ruled, "orderid", orders, "_order_ok"),
                          "productid", products.select("productid"), "_product_ok")
    unknown = first_rule([(~F.col("_order_ok"), "unknown_order"), (~F.col("_product_ok"), "unknown_product")])
    rule = F.when(F.coalesce("rule", F.lit("duplicate_key")) == "duplicate_key", F.coalesce(unknown, "rule")).otherwise(F.col("rule"))
    return Loaded(flagged.select(*cols, rule.alias("rule")), [
        F.col("orderid"), F.col("productid"), money("unitprice").alias("unitprice"),
        F.col("quantity").cast("int").alias("quantity"), money("discount").alias("discount")])


def order_export_fates(exports: DataFrame, customers: DataFrame, employees: DataFrame,
                       stored: DataFrame) -> DataFrame:
    """What becomes of every row when order exports are loaded one day's file after another.

    The first row of an order that breaks no rule is appended, in order of extraction, unless `stored`
    (orderid) has the order; all later ones are refused.  Equal rows are one row here: `copies` says how
    often it occurs, `appended` is 1 if one of them is appended, and `rule` is why the others are not.
    The first row of an order is found by an aggregate, so an order with any number of rows is combined
    before it moves.
    """
    cols = column_names(TYPED_SCHEMAS["orders"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    rows = (exports.select(*cols).withColumn("customerid", rtrim_blanks("customerid"))
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).withColumn("export_date", day))
    known = _flag_known(_flag_known(rows, "customerid", customers.select(rtrim_blanks("customerid").alias("customerid")),
                                    "_cust_ok", counted=exports),
                        "employeeid", employees.select("employeeid"), "_emp_ok")
    ruled = known.withColumn("rule", first_rule([
        (F.col("customerid").isNotNull() & ~F.col("_cust_ok"), "unknown_customer"),
        (F.col("employeeid").isNotNull() & ~F.col("_emp_ok"), "unknown_employee"),
        (out_of_smallint_range("shipvia"), "out_of_range:shipvia")])).drop("_cust_ok", "_emp_ok")
    rest = [c for c in cols if c not in ("orderid", "extracted_at")]
    row = F.struct("extracted_at", *rest)
    first = (ruled.filter(F.col("rule").isNull()).groupBy("orderid").agg(F.min(row).alias("_first"))
             .join(stored.select("orderid").distinct(), "orderid", "left_anti"))
    appended = F.when(F.col("rule").isNull() & F.col("_first").eqNullSafe(row), 1).otherwise(0)
    return (ruled.join(first, "orderid", "left").withColumn("appended", F.coalesce(appended, F.lit(0)))
            .withColumn("rule", F.when(F.col("copies") > F.col("appended"), F.coalesce("rule", F.lit("key_exists"))))
            .drop("_first"))


def export_log(fates: DataFrame) -> DataFrame:
    """Per export date the number of rows, and how many were rejected, refused and appended."""
    refused = F.when(F.col("rule") == "key_exists", F.col("copies") - F.col("appended")).otherwise(0)
    rejected = F.when(F.col("rule") != "key_exists", F.col("copies")).otherwise(0)
    return fates.groupBy("export_date").agg(*[F.sum(c).cast("bigint").alias(name) for name, c in (
        ("rows", F.col("copies")), ("rejected", rejected), ("refused", refused), ("appended", F.col("appended")))])
