"""How likely open orders are to miss their required date, from how long orders take to ship.

Orders that are still open say something too: they have taken longer than their age.  The share of orders
still open after each number of days (the Kaplan-Meier estimate) counts them as long as they were watched.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_shares(orders: DataFrame, as_of: datetime.date) -> list[float]:
    """Share of orders not shipped by the end of day 0, 1, ... after their order date, as known on `as_of`.

    One number for each day that an order can be old reaches the driver, however many orders there are.
    """
    shipped = F.col("shippeddate") <= F.lit(as_of)
    days = F.greatest(F.lit(0), F.datediff(F.when(shipped, F.col("shippeddate")).otherwise(F.lit(as_of)), "orderdate"))
    counts = {r.days: (r.shipped, r.orders) for r in
              orders.filter(F.col("orderdate") <= F.lit(as_of)).groupBy(days.alias("days"))
              .agg(F.count_if(F.coalesce(shipped, F.lit(False))).alias("shipped"), F.count(F.lit(1)).alias("orders")).collect()}
    watched, share, out = sum(n for _, n in counts.values()), 1.0, []
    for day in range(max(counts, default=-1) + 1):
        shipped_now, gone = counts.get(day, (0, 0))
        share *= 1 - shipped_now / watched if watched else 1.0
        watched -= gone
        out.append(share)
    return out


def late_shipment_risk(orders: DataFrame, as_of: datetime.date = datetime.date(2024, 7, 1)) -> DataFrame:
    """Orders open and not overdue on `as_of`, with the estimated chance that they ship after the required date.

    `orders` holds the latest version of each order.  `late` tells what really happened.
    """
    day = F.lit(as_of)
    shares = open_shares(orders, as_of)
    curve = orders.sparkSession.createDataFrame(list(enumerate(shares)), "days int, share double")
    last = F.lit(max(len(shares) - 1, 0))
    still_open = (orders.filter((F.col("orderdate") <= day) & (F.col("requireddate") >= day)
                                & (F.col("shippeddate").isNull() | (F.col("shippeddate") > day)))
                  .withColumn("age", F.datediff(day, "orderdate"))
                  .withColumn("due", F.least(last, F.datediff("requireddate", "orderdate"))))
    now, then = (curve.select(F.col("days").alias(c), F.col("share").alias(f"{c}_share")) for c in ("age", "due"))
    risk = F.when(F.col("age_share") > 0, F.col("due_share") / F.col("age_share")).otherwise(1.0)
    return still_open.join(now, "age").join(then, "due").select(
        "orderid", "requireddate", risk.alias("late_risk"),
        (F.col("shippeddate").isNull() | (F.col("shippeddate") > F.col("requireddate"))).alias("late"))
