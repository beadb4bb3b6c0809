"""Order, staff, catalog and line-level reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import reports, star
from orderlake.operators.ingest import ingest_customers
from orderlake.operators.versions import current_orders, order_versions as versions_of
from orderlake.sources.raw import RawTables


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_orders(RawTables(spark, base_dir).order_headers)


def _fact(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return star.orderline_fact(raw.order_headers, raw.order_details, extra)


def _lines_of_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order lines whose order has a header, for queries that need no header column."""
    raw = RawTables(spark, base_dir)
    return star.lines_of_orders(raw.order_headers, raw.order_details)


def sales_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per employee first name, largest first."""
    return reports.sales_by_employee(_orders(spark, base_dir),
                                     RawTables(spark, base_dir).employees)


def employees_region_text_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose region is the literal text NULL."""
    return reports.employees_region_text_null(RawTables(spark, base_dir).employees)


def company_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain and distinct counts of company names."""
    return reports.company_name_counts(RawTables(spark, base_dir).customers)


def max_order_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest order key in the exports."""
    return reports.max_order_key(RawTables(spark, base_dir).order_headers)


def orders_with_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to their employees, both keys kept."""
    return reports.orders_with_employees(_orders(spark, base_dir),
                                         RawTables(spark, base_dir).employees)


def orders_natural_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to employees on their shared column names."""
    return reports.orders_natural_join(_orders(spark, base_dir),
                                       RawTables(spark, base_dir).employees)


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with no order line."""
    return reports.orders_without_lines(_orders(spark, base_dir),
                                        RawTables(spark, base_dir).order_details)


def order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders exported in several distinct versions."""
    return versions_of(RawTables(spark, base_dir).order_headers)


def employee_monthly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and freight per employee and month."""
    return reports.employee_monthly_orders(_orders(spark, base_dir))


def freight_by_shipper_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and freight per shipper and month."""
    return reports.freight_by_shipper_month(_orders(spark, base_dir))


def late_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipped and late orders per shipper and year."""
    return reports.late_shipments(_orders(spark, base_dir))


def shipping_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from order to shipment per shipper."""
    return reports.shipping_lead_times(_orders(spark, base_dir))


def product_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key a sale would use for each catalog product name."""
    return reports.product_name_lookup(RawTables(spark, base_dir).products)


def ambiguous_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that resolve to several keys."""
    raw = RawTables(spark, base_dir)
    return reports.ambiguous_names(raw.customers, raw.products)


def unmatched_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale request names matching no company exactly."""
    raw = RawTables(spark, base_dir)
    return reports.unmatched_customer_names(raw.sale_requests, raw.customers)


def employee_sales_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and value per employee over the fact."""
    return reports.employee_sales_value(_fact(spark, base_dir, ("employeeid",)))


def customer_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units, value and order dates per customer."""
    return reports.customer_sales_totals(_fact(spark, base_dir))


def product_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and value per product and month."""
    return reports.product_monthly_sales(_fact(spark, base_dir))


def product_yearly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per product and year against the previous year."""
    return reports.product_yearly_growth(_fact(spark, base_dir))


def cumulative_monthly_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly line value with a year-to-date running total."""
    return reports.cumulative_monthly_value(_fact(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer retention by first-order cohort."""
    return reports.customer_cohorts(_fact(spark, base_dir))


def top_products_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three products with the most lines in every month."""
    return reports.top_per_month(_fact(spark, base_dir), "productid")


def top_clients_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three customers with the most lines in every month."""
    return reports.top_per_month(_fact(spark, base_dir), "customerid")


def sales_rollup_country_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line value by country and city with subtotals and a grand total."""
    customers = ingest_customers(RawTables(spark, base_dir).customers).accepted
    return reports.sales_rollup_country_city(_fact(spark, base_dir), customers)


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per number of lines."""
    return reports.basket_size_distribution(_lines_of_orders(spark, base_dir))


def frequent_product_pairs(spark: SparkSession, base_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least `min_orders` orders."""
    raw = RawTables(spark, base_dir)
    return reports.frequent_product_pairs(star.known_lines(raw.order_headers, raw.order_details), min_orders)


# Line history of the customers with one company name.  The name is a bound
# parameter, never spliced into the text, so names with apostrophes work.
CUSTOMER_ORDER_HISTORY_SQL = """
SELECT f.orderid,
       f.customerid,
       f.orderdate,
       count(*) AS lines,
       coalesce(sum(f.quantity), 0) AS units,
       CAST(coalesce(sum(f.unitprice * f.quantity), 0) AS DECIMAL(23,2)) AS value
FROM {fact} AS f
WHERE f.customerid IN (
    SELECT rtrim(c.customerid) FROM {customers} AS c JOIN {named} AS n ON c.companyname = n.companyname)
GROUP BY f.orderid, f.customerid, f.orderdate
"""


def customer_order_history(spark: SparkSession, base_dir: str,
                           who: str | None = None) -> DataFrame:
    """All orders of the customers named `who`, with line counts and value.

    Without `who`, the company with the most order lines is used (ties to
    the smaller name); that choice is one small aggregate.
    """
    raw = RawTables(spark, base_dir)
    fact = _fact(spark, base_dir)
    if who is None:
        named = (_fact(spark, base_dir).groupBy("customerid").count()
                 .join(raw.customers.select(F.rtrim("customerid").alias("customerid"), "companyname"), "customerid")
                 .filter(F.col("companyname").isNotNull())
                 .groupBy("companyname").agg(F.sum("count").alias("lines"))
                 .orderBy(F.col("lines").desc(), "companyname").limit(1).select("companyname"))
    else:
        named = spark.sql("SELECT :who AS companyname", args={"who": who})
    return spark.sql(CUSTOMER_ORDER_HISTORY_SQL, fact=fact, customers=raw.customers, named=named)


def open_orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders waiting for shipment at the end of every month, and the overdue ones."""
    return reports.open_orders_by_month(_orders(spark, base_dir))


def retried_sale_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale requests that a client sent again within ten minutes."""
    return reports.retried_requests(RawTables(spark, base_dir).sale_requests)


def employee_territory_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and value per employee and customer country."""
    customers = ingest_customers(RawTables(spark, base_dir).customers).accepted
    return reports.employee_territory_sales(_fact(spark, base_dir, ("employeeid",)), customers)
