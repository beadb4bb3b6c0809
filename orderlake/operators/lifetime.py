"""Expected value of customers, from how often they order and for how much.

Orders of a customer arrive at a rate of their own, and rates differ between customers as a gamma
distribution; order values scatter around a mean of the customer's own.  Both distributions are fitted to
all customers by their moments.  An estimate is then the mean of what is known of the customer and of
customers in general, each weighted by how much it says, so few orders pull it towards the average.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import line_value, sum_or_zero
from orderlake.session import cut_lineage

_DAYS_A_YEAR = 365.25


def order_values(orders: DataFrame, details: DataFrame) -> DataFrame:
    """customerid, orderdate and value of every dated order with lines and a customer."""
    values = details.groupBy("orderid").agg(sum_or_zero(line_value("unitprice", "quantity"), "decimal(23,2)").alias("value"))
    return (orders.filter("orderdate is not null and customerid is not null").select("orderid", "customerid", "orderdate")
            .join(values, "orderid").select("customerid", "orderdate", "value"))


def expected_values(customers: DataFrame, values: DataFrame, as_of: datetime.date, column: str) -> DataFrame:
    """Per customer the expected order value of the year from `as_of`, from orders before it.

    Customers without orders are expected to order as the model says of them.
    """
    past = values.filter(F.col("orderdate") < F.lit(as_of)).withColumn("v", F.col("value").cast("double"))
    known = past.groupBy("customerid").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("sum"),
                                           F.sum(F.col("v") * F.col("v")).alias("squares"))
    known = customers.select("customerid").join(known, "customerid", "left").fillna(0, ["n", "sum", "squares"])
    start = past.agg(F.min("orderdate")).first()[0]
    if start is None:
        return known.select("customerid", F.lit(0.0).alias(column))
    years = max((as_of - start).days, 1) / _DAYS_A_YEAR
    some = F.col("n") > 0
    mean = F.when(some, F.col("sum") / F.col("n"))
    rate, spread, value, apart, within, free, share = (x or 0.0 for x in known.agg(
        F.avg("n"), F.var_pop("n"), F.sum("sum") / F.sum("n"), F.var_pop(mean),
        F.sum(F.when(some, F.col("squares") - F.col("sum") * mean)), F.sum(F.when(some, F.col("n") - 1)),
        F.avg(F.when(some, 1 / F.col("n")))).first())
    # Years of observation, and orders, that what holds for all customers counts for.
    rest = spread - rate
    prior_years = years * rate / rest if rest > 0 else 1e9
    noise = within / free if free else 0.0
    differ = apart - noise * share
    prior_orders = noise / differ if differ > 0 else 1e9
    orders_a_year: Column = (F.lit(prior_years * rate / years) + F.col("n")) / (prior_years + years)
    order_value = (F.lit(prior_orders * value) + F.col("sum")) / F.greatest(F.lit(prior_orders) + F.col("n"), F.lit(1e-9))
    return known.select("customerid", F.greatest(F.lit(0.0), orders_a_year * order_value).alias(column))


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, details: DataFrame,
                            as_of: datetime.date = datetime.date(2025, 1, 1)) -> DataFrame:
    """Orders, their average value, and the expected value of the year from `as_of` for every customer.

    The same estimate for the year before, made without that year's orders, stands beside what was
    really ordered in it (backtest_value, actual_value).
    """
    # Both estimates and the totals read the values, several times in all.
    values = cut_lineage(order_values(orders, details).filter(F.col("orderdate") < F.lit(as_of)))
    last_day = 28 if as_of.month == 2 else as_of.day
    before = as_of.replace(year=as_of.year - 1, day=min(as_of.day, last_day))
    totals = values.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("_value"),
        F.sum(F.when(F.col("orderdate") >= F.lit(before), F.col("value"))).alias("actual_value"))
    return (expected_values(customers, values, as_of, "expected_value")
            .join(expected_values(customers, values, before, "backtest_value"), "customerid")
            .join(totals, "customerid", "left")
            .select("customerid", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    (F.col("_value").cast("double") / F.col("orders")).alias("avg_order_value"),
                    "expected_value", "backtest_value",
                    F.coalesce("actual_value", F.lit(0)).cast("decimal(23,2)").alias("actual_value")))
