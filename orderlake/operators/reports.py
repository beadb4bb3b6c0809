"""Reports over the order-line fact, current orders and the catalog.

Line-level reports read the fact (one row per distinct order line with its
order's customer and date).  Order-level reports read each order's latest
version.  Aggregates combine map-side before shuffling, so a hot customer
or product costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import line_value, money, normal_name, rtrim_blanks, sum_or_zero
from orderlake.operators.baskets import baskets, pairs_together
from orderlake.operators.skew import salted_left_join

VALUE = "decimal(23,2)"


def _value() -> F.Column:
    return sum_or_zero(line_value("unitprice", "quantity"), VALUE)


def _with_customer(fact: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """Fact rows with customer columns; rows without a customer drop out.

    The hot customer's lines are spread over several tasks by a salted join.
    """
    lookup = customers.select("customerid", *columns).withColumn("_matched", F.lit(True))
    return (salted_left_join(fact, lookup, "customerid")
            .filter(F.col("_matched")).drop("_matched"))


def _ym(date_col: str = "orderdate"):
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


# --- Order and staff reports ------------------------------------------------

def sales_by_employee(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders per employee first name (namesakes merge), largest first."""
    return (orders.select("orderid", "employeeid")
            .join(employees.select("employeeid", "firstname"), "employeeid", "inner")
            .groupBy("firstname").agg(F.count("orderid").alias("sales"))
            .orderBy(F.col("sales").desc(), F.col("firstname").asc()))


def employees_region_text_null(employees: DataFrame) -> DataFrame:
    """Employees whose region is the literal text 'NULL'; true nulls do not match."""
    return (employees.filter(F.col("region") == F.lit("NULL"))
            .select("employeeid", "lastname", "firstname", "region"))


def company_name_counts(customers: DataFrame) -> DataFrame:
    """Rows with a company name and distinct company names, compared exactly."""
    return customers.agg(F.count("companyname").alias("companies"),
                         F.count_distinct("companyname").alias("distinct_companies"))


def max_order_key(order_headers: DataFrame) -> DataFrame:
    """Largest order key over all exported rows; null for no rows."""
    return order_headers.agg(F.max("orderid").alias("max_orderid"))


def orders_with_employees(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Each order with its employee's columns; the employee key kept as employee_key."""
    emp = employees.withColumnRenamed("employeeid", "employee_key")
    joined = orders.join(emp, orders["employeeid"] == emp["employee_key"], "inner")
    return joined.select(*orders.columns, *emp.columns)


def orders_natural_join(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders joined to employees on every shared column name, one copy kept."""
    shared = [c for c in orders.columns if c in employees.columns]
    if not shared:
        raise ValueError("no column name is shared")
    joined = orders.join(employees, shared, "inner")
    rest = [c for c in employees.columns if c not in shared]
    return joined.select(*orders.columns, *rest)


def orders_without_lines(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Current orders with no order line at all."""
    return (orders.join(order_details.select("orderid"), "orderid", "left_anti")
            .select("orderid", "customerid", "orderdate"))


def employee_monthly_orders(orders: DataFrame) -> DataFrame:
    """Orders and freight per employee and calendar month of the order date."""
    return (orders.groupBy("employeeid", *_ym())
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(money("freight")).cast("decimal(22,2)").alias("freight")))


def freight_by_shipper_month(orders: DataFrame) -> DataFrame:
    """Orders and freight per shipper and calendar month; freight 0 when all null."""
    return (orders.groupBy("shipvia", *_ym())
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_or_zero(money("freight"), "decimal(22,2)").alias("freight")))


def late_shipments(orders: DataFrame) -> DataFrame:
    """Shipped orders per shipper and order year, and how many shipped late."""
    shipped = orders.filter(F.col("shippeddate").isNotNull() & F.col("requireddate").isNotNull()
                            & F.col("orderdate").isNotNull())
    return (shipped.groupBy("shipvia", F.year("orderdate").alias("year"))
            .agg(F.count(F.lit(1)).alias("shipped"),
                 F.count_if(F.col("shippeddate") > F.col("requireddate")).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("shipped")))


def shipping_lead_times(orders: DataFrame) -> DataFrame:
    """Shipped orders per shipper with mean and largest days from order to shipment."""
    shipped = orders.filter(F.col("orderdate").isNotNull() & F.col("shippeddate").isNotNull())
    days = F.datediff("shippeddate", "orderdate")
    return (shipped.groupBy("shipvia")
            .agg(F.count(F.lit(1)).alias("shipped"),
                 F.avg(days).cast("double").alias("avg_days"),
                 F.max(days).cast("int").alias("max_days")))


# --- Catalog and name lookups ----------------------------------------------

def product_name_lookup(products: DataFrame) -> DataFrame:
    """Per product name: the key a sale would use, active and total counts."""
    active = F.col("discontinued") == 0
    return (products.groupBy("productname")
            .agg(F.min(F.when(active, F.col("productid"))).alias("productid"),
                 F.count_if(active).alias("active"),
                 F.count(F.lit(1)).alias("total")))


def ambiguous_names(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Company and active product names resolving to several keys, with the key picked."""
    cust = (customers.filter(F.col("companyname").isNotNull())
            .select(F.col("companyname").alias("name"),
                    rtrim_blanks("customerid").alias("key"))
            .filter(F.col("key").isNotNull())
            .groupBy("name").agg(F.count_distinct("key").alias("keys"),
                                 F.min("key").alias("chosen_key"))
            .withColumn("kind", F.lit("customer")))
    prod = (products.filter((F.col("discontinued") == 0) & F.col("productname").isNotNull())
            .groupBy(F.col("productname").alias("name"))
            .agg(F.count_distinct("productid").alias("keys"),
                 F.min("productid").cast("string").alias("chosen_key"))
            .withColumn("kind", F.lit("product")))
    return (cust.unionByName(prod).filter(F.col("keys") >= 2)
            .select("kind", "name", "keys", "chosen_key"))


def unmatched_customer_names(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Request names matching no company exactly, with a forgiving suggestion."""
    names = (requests.filter(F.col("who").isNotNull())
             .groupBy("who").agg(F.count(F.lit(1)).alias("requests")))
    exact = customers.select(F.col("companyname").alias("who")).distinct()
    unmatched = names.join(exact, "who", "left_anti")
    by_normal = (customers.filter(F.col("companyname").isNotNull())
                 .select(normal_name("companyname").alias("_norm"),
                         rtrim_blanks("customerid").alias("cid"))
                 .groupBy("_norm").agg(F.min("cid").alias("suggested_customerid"),
                                       F.count_distinct("cid").alias("candidates")))
    return (unmatched.withColumn("_norm", normal_name("who"))
            .join(by_normal, "_norm", "left")
            .select("who", "requests", "suggested_customerid",
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint")
                    .alias("candidates")))


# --- Line-level reports over the fact ---------------------------------------

def employee_sales_value(fact_with_employee: DataFrame) -> DataFrame:
    """Orders with lines, lines and line value per employee of the order."""
    return (fact_with_employee.groupBy("employeeid")
            .agg(F.count_distinct("orderid").alias("orders"),
                 F.count(F.lit(1)).alias("lines"), _value().alias("value")))


def customer_sales_totals(fact: DataFrame) -> DataFrame:
    """Orders, lines, units, value and first and last order date per customer."""
    return (fact.groupBy("customerid")
            .agg(F.count_distinct("orderid").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 sum_or_zero(F.col("quantity"), "bigint").alias("units"),
                 _value().alias("value"),
                 F.min("orderdate").alias("first_order"),
                 F.max("orderdate").alias("last_order")))


def product_monthly_sales(fact: DataFrame) -> DataFrame:
    """Lines, units and value per calendar month and product."""
    return (fact.groupBy(*_ym(), "productid")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_or_zero(F.col("quantity"), "bigint").alias("units"),
                 _value().alias("value")))


def product_yearly_growth(fact: DataFrame) -> DataFrame:
    """Lines per product and year against the same product's previous calendar year."""
    yearly = (fact.filter(F.col("orderdate").isNotNull())
              .groupBy("productid", F.year("orderdate").alias("year"))
              .agg(F.count(F.lit(1)).alias("lines")))
    prev = yearly.select("productid", (F.col("year") + 1).alias("year"),
                         F.col("lines").alias("prev_lines"))
    joined = yearly.join(prev, ["productid", "year"], "left").withColumn(
        "prev_lines", F.coalesce(F.col("prev_lines"), F.lit(0)).cast("bigint"))
    growth = F.when(F.col("prev_lines") != 0,
                    (F.col("lines") - F.col("prev_lines")) / F.col("prev_lines"))
    return joined.select("productid", "year", "lines", "prev_lines",
                         growth.cast("double").alias("growth"))


def cumulative_monthly_value(fact: DataFrame) -> DataFrame:
    """Line value per calendar month with a running total within each year.

    The running total runs over the monthly aggregate (at most twelve rows
    per year), never over lines.
    """
    monthly = (fact.filter(F.col("orderdate").isNotNull())
               .groupBy(*_ym()).agg(_value().alias("value")))
    to_date = Window.partitionBy("year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("year_to_date", F.sum("value").over(to_date).cast(VALUE))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Distinct active customers per first-order cohort and months since it.

    Activity is first reduced to distinct (customer, month) pairs, combined
    map-side, so a hot customer contributes one row per month before any
    shuffle by customer; each customer's cohort is then a window minimum.
    A cohort's size is its count at offset 0, read by a window over the
    small per-cohort result instead of a second pass and a join.
    """
    ym = F.year("orderdate") * 12 + F.month("orderdate") - 1
    active = (fact.filter(F.col("customerid").isNotNull() & F.col("orderdate").isNotNull())
              .select("customerid", ym.alias("ym"))
              .distinct())
    with_cohort = active.withColumn(
        "cohort", F.min("ym").over(Window.partitionBy("customerid")))
    counts = (with_cohort.groupBy("cohort", (F.col("ym") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort"))
    return counts.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "customers", size.cast("bigint").alias("cohort_size"))


def top_per_month(fact: DataFrame, item: str, k: int = 3) -> DataFrame:
    """The k items with the most lines in every calendar month, ranked 1..k.

    Ties go to the smaller item.  Spark plans the rank filter as a group
    limit applied before the shuffle, so each month carries at most k rows
    per partition into the final window.
    """
    counted = (fact.filter(F.col("orderdate").isNotNull() & F.col(item).isNotNull())
               .groupBy(*_ym(), item).agg(F.count(F.lit(1)).alias("lines")))
    order = Window.partitionBy("year", "month").orderBy(F.col("lines").desc(), F.col(item).asc())
    return (counted.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("year", "month", F.col("rank").cast("int").alias("rank"), item, "lines"))


def sales_rollup_country_city(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Line value by country and city with country subtotals and a grand total.

    One aggregation with grouping sets; grouping_id tells a subtotal's null
    apart from a real null country or city.
    """
    joined = _with_customer(fact, customers, ["country", "city"])
    rolled = (joined.rollup("country", "city")
              .agg(F.count(F.lit(1)).alias("lines"), _value().alias("value"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("city"))
             .when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "country", "city", "lines", "value")


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have one line, two lines, and so on."""
    sizes = fact.groupBy("orderid").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("orders"))


def frequent_product_pairs(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least `min_orders` orders (no cap).

    Each order becomes one basket, whose pairs are listed in place without a join.  Only frequent pairs
    meet the numbers of baskets that hold their products.
    """
    orders = baskets(fact)
    n_baskets = orders.agg(F.count(F.lit(1))).scalar()
    holding = (orders.select(F.explode("products").alias("product"))
               .groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    pairs = pairs_together(orders).filter(F.col("orders") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "orders",
                        (F.col("orders") / n_baskets).alias("support"),
                        (F.col("orders") / F.col("na")).alias("confidence_ab"),
                        (F.col("orders") / F.col("nb")).alias("confidence_ba"))


def employee_territory_sales(fact_with_employee: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, lines and line value per employee and customer country.

    Lines whose customer is not a typed customer drop out; a null employee
    or country is a group of its own.  The customer side is reduced to
    (customerid, country) before the join, and the hot customer's lines
    are combined map-side by the aggregate.
    """
    joined = _with_customer(fact_with_employee, customers, ["country"])
    return (joined.groupBy("employeeid", "country")
            .agg(F.count_distinct("orderid").alias("orders"),
                 F.count(F.lit(1)).alias("lines"), _value().alias("value")))


def open_orders_by_month(orders: DataFrame) -> DataFrame:
    """Orders not yet shipped at the end of each month, and those of them past their required date.

    Orders are first counted per month of order, shipment and due date, which leaves few rows
    however many orders there are; only these are spread over the months in between.
    """
    dated = orders.filter(F.col("orderdate").isNotNull())
    first, last = (dated.agg(f("orderdate").alias("d")).select(F.trunc("d", "month")).scalar()
                   for f in (F.min, F.max))
    month = F.expr("interval 1 month")
    begun = F.trunc("orderdate", "month")
    shipped = F.coalesce(F.trunc("shippeddate", "month"), F.add_months(last, 1))
    # The first month whose last day lies after the required date.
    due = F.trunc(F.date_add("requireddate", 1), "month")
    spans = dated.groupBy(begun.alias("begun"), F.least(shipped, F.add_months(last, 1)).alias("shipped"),
                          due.alias("due")).agg(F.count(F.lit(1)).alias("n"))
    held = (spans.filter("begun < shipped")
            .withColumn("m", F.explode(F.sequence("begun", F.add_months("shipped", -1), month))))
    months = dated.select(F.lit(1)).limit(1).select(F.explode(F.sequence(first, last, month)).alias("m"))
    counted = held.groupBy("m").agg(F.sum("n").alias("open"),
                                    F.sum(F.when(F.col("due") <= F.col("m"), F.col("n"))).alias("late"))
    return months.join(counted, "m", "left").select(
        F.last_day("m").alias("month_end"), F.coalesce("open", F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("overdue"))


def retried_requests(requests: DataFrame, minutes: int = 10) -> DataFrame:
    """Requests sent again within `minutes` of an equal one, with the first of their chain."""
    call = Window.partitionBy("who", "what", "price", "quantity", "e_id").orderBy("received_at", "seq")
    wait = F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(call))
    placed = requests.select("seq", "who", "what", "price", "quantity", "e_id", "received_at",
                             F.coalesce(wait <= minutes * 60_000_000, F.lit(False)).alias("retry"),
                             F.row_number().over(call).alias("place"))
    chain = F.last(F.when(~F.col("retry"), F.struct("seq", "place")), ignorenulls=True).over(
        call.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn("first", chain).filter("retry").select(
        "seq", F.col("first.seq").alias("first_seq"), (F.col("place") - F.col("first.place") + 1).alias("attempt"))
