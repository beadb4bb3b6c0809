"""Corrections of stored tables: accounts that are one company, and sales recorded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sales import ACCEPTED, restock_events
from orderlake.operators.skew import salted_left_join


def company_accounts(customers: DataFrame) -> DataFrame:
    """customerid, companyname and `kept`, the smallest customerid with exactly the same company name."""
    kept = customers.groupBy("companyname").agg(F.min("customerid").alias("kept"))
    return salted_left_join(customers.select("customerid", "companyname"), kept, "companyname")


def moved_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with the kept account of their customer; those of unknown customers stay as they are."""
    moves = accounts.filter("customerid <> kept").select("customerid", "kept")
    return (salted_left_join(orders, moves, "customerid")
            .withColumn("customerid", F.coalesce("kept", "customerid")).select(*orders.columns))


def account_report(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per kept account: accounts merged into it, the orders that they brought, and all its orders.

    `orders` are those before the merge.  They are counted per customer first, so that no customer's
    orders meet in one task.
    """
    counts = orders.groupBy("customerid").agg(F.count(F.lit(1)).alias("n"))
    moved = F.col("customerid") != F.col("kept")
    n = F.coalesce("n", F.lit(0))
    return (accounts.join(counts, "customerid", "left").groupBy("kept", "companyname")
            .agg(F.count_if(moved).alias("merged"), F.sum(F.when(moved, n).otherwise(0)).alias("moved_orders"),
                 F.sum(n).alias("orders")).withColumnRenamed("kept", "customerid"))


def repeated_sales(outcomes: DataFrame, retries: DataFrame) -> DataFrame:
    """Accepted sales of calls that had been accepted before, with the order of the first (`kept_orderid`).

    `retries` has seq, first_seq and attempt of every request that a client sent again.
    """
    accepted = (outcomes.filter(F.col("status") == ACCEPTED).join(retries, "seq", "left")
                .select("orderid", "seq", "productid", "quantity", F.coalesce("first_seq", "seq").alias("chain"),
                        F.coalesce("attempt", F.lit(1)).alias("attempt")))
    sale = (accepted.groupBy("chain").agg(F.min_by("orderid", "attempt").alias("kept_orderid"), F.max("attempt").alias("last"))
            .filter("last > 1").drop("last"))
    return (salted_left_join(accepted, sale, "chain").filter("orderid <> kept_orderid")
            .select("orderid", "seq", "kept_orderid", "productid", "quantity"))


def returned_stock(cancelled: DataFrame, restocks: DataFrame, products: DataFrame) -> DataFrame:
    """Units that cancelled sales give back per product: those sold since its stock was last reset."""
    reset = restock_events(restocks, products).groupBy("productid").agg(F.max("pos").alias("reset"))
    return (cancelled.join(reset, "productid", "left").filter("reset is null or reset < seq")
            .groupBy("productid").agg(F.sum("quantity").alias("returned")))
