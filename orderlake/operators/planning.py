"""Planning analytics: demand forecasts and customer segments.

Both reduce the fact to a small per-product or per-customer table first.
The few constants they need (a span of months, twelve seasonal factors,
four quantile cut points per measure) stay inside the plan as scalar
subqueries or a twelve-row table; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import line_value, sum_or_zero

# Months of history averaged into a product's current level.
LEVEL_MONTHS = 12
# Quantile cut points that split a measure into five scores.
SCORE_CUTS = [0.2, 0.4, 0.6, 0.8]


def _ym(date_col: str = "orderdate") -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def monthly_product_lines(fact: DataFrame) -> DataFrame:
    """Lines per product and month index (year * 12 + month - 1)."""
    return (fact.filter(F.col("orderdate").isNotNull())
            .groupBy("productid", _ym().alias("ym")).agg(F.count(F.lit(1)).alias("lines")))


def seasonal_index(monthly: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Twelve rows (m, seasonal_index): calendar month m's average lines over the average month.

    All products are pooled.  A calendar month's average divides its lines
    by how many times that month occurs in the span [lo, hi] of month
    indexes, so months without lines count as 0; a month the span never
    reaches gets 1.  The table has twelve rows whatever the data size.
    """
    spark = monthly.sparkSession
    total = monthly.agg(F.sum("lines")).scalar()
    mean_month = total / (hi - lo + F.lit(1))
    by_month = monthly.groupBy((F.col("ym") % 12).alias("m")).agg(F.sum("lines").alias("m_lines"))
    calendar = spark.range(12).select(F.col("id").cast("int").alias("m"))
    m = F.col("m")
    occurrences = F.floor((hi - m) / 12) - F.floor((lo - m - F.lit(1)) / 12)
    index = F.when(occurrences > 0,
                   F.coalesce(F.col("m_lines"), F.lit(0)) / occurrences / mean_month) \
        .otherwise(F.lit(1.0))
    return calendar.join(by_month, "m", "left").select("m", index.cast("double")
                                                       .alias("seasonal_index"))


def monthly_demand_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast lines per product for the `horizon` months after the history.

    forecast = level x seasonal index, where level is the product's average
    lines per month over the last twelve months of the history (months
    without lines count as 0) and the seasonal index is the pooled
    calendar-month factor.  The span of the history is a scalar subquery
    and the index a twelve-row table, so the whole forecast is one plan.
    """
    monthly = monthly_product_lines(fact)
    span = monthly.agg(F.min("ym").alias("lo"), F.max("ym").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    index = seasonal_index(monthly, lo, hi)
    recent = F.when(F.col("ym") > hi - LEVEL_MONTHS, F.col("lines")).otherwise(F.lit(0))
    levels = monthly.groupBy("productid").agg(
        (F.sum(recent) / F.lit(float(LEVEL_MONTHS))).alias("level"))
    ahead = (levels.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("_target", hi + F.col("horizon"))
             .withColumn("m", (F.col("_target") % 12).cast("int")))
    return ahead.join(F.broadcast(index), "m").select(
        "productid",
        F.floor(F.col("_target") / 12).cast("int").alias("year"),
        (F.col("_target") % 12 + 1).cast("int").alias("month"),
        F.col("horizon").cast("int").alias("horizon"),
        F.col("level").cast("double").alias("level"),
        "seasonal_index",
        (F.col("level") * F.col("seasonal_index")).alias("forecast_lines"))


def _score(x: Column, cuts: Column, higher_is_better: bool) -> Column:
    """1..5 from the number of cut points (an array column) a value exceeds."""
    above = sum(F.when(x > F.element_at(cuts, i + 1), 1).otherwise(0)
                for i in range(len(SCORE_CUTS)))
    score = (F.lit(1) + above) if higher_is_better else (F.lit(len(SCORE_CUTS) + 1) - above)
    return F.when(x.isNull(), F.lit(1)).otherwise(score).cast("int")


def customer_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and value scores (1-5) and a named segment per row of `customers`.

    A customer without orders has no recency, frequency and value 0, and the
    segment `no_orders`; cut points come from the others.

    Recency is days from the customer's last order to the last order date
    in the whole fact.  Cut points are approximate quantiles over customers;
    they and the last order date are scalar subqueries of the same plan.
    """
    per = (fact.filter(F.col("customerid").isNotNull())
           .groupBy("customerid")
           .agg(F.max("orderdate").alias("last_order"),
                F.count_distinct("orderid").alias("frequency"),
                sum_or_zero(line_value("unitprice", "quantity"), "decimal(23,2)")
                .alias("monetary")))
    as_of = fact.agg(F.max("orderdate")).scalar()
    per = per.withColumn("recency_days", F.datediff(as_of, F.col("last_order")).cast("int"))
    r_cuts = per.agg(F.percentile_approx("recency_days", SCORE_CUTS, 10_000)).scalar()
    f_cuts = per.agg(F.percentile_approx("frequency", SCORE_CUTS, 10_000)).scalar()
    m_cuts = per.agg(F.percentile_approx(F.col("monetary").cast("double"), SCORE_CUTS,
                                         10_000)).scalar()
    r = _score(F.col("recency_days"), r_cuts, higher_is_better=False)
    f = _score(F.col("frequency"), f_cuts, higher_is_better=True)
    m = _score(F.col("monetary").cast("double"), m_cuts, higher_is_better=True)
    per = (customers.select("customerid").join(per, "customerid", "left")
           .fillna(0, ["frequency"])
           .withColumn("monetary", F.coalesce("monetary", F.lit(0).cast("decimal(23,2)"))))
    scored = per.withColumn("r_score", r).withColumn("f_score", f).withColumn("m_score", m)
    segment = (F.when(F.col("frequency") == 0, F.lit("no_orders"))
               .when((F.col("r_score") >= 4) & (F.col("f_score") >= 4), F.lit("champions"))
               .when((F.col("r_score") <= 2) & (F.col("f_score") >= 4), F.lit("cannot_lose"))
               .when(F.col("f_score") >= 4, F.lit("loyal"))
               .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), F.lit("new"))
               .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), F.lit("at_risk"))
               .when((F.col("r_score") <= 2), F.lit("lost"))
               .otherwise(F.lit("potential")))
    return scored.select("customerid", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score", segment.alias("segment"))
