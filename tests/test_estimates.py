"""Near names equal comparing all; rolled-up customers and shipping risks stay within their bounds."""

import datetime
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.columns import normal_name, rtrim_blanks
from orderlake.operators import lateness, names
from orderlake.operators.versions import current_orders
from orderlake.plans import analytics_queries, sales_queries, star_queries, stored_star
from orderlake.sources.raw import RawTables


def nearest_plainly(requests, customers, distance=2):
    pairs = requests.select("seq", "who", normal_name("who").alias("a")).join(
        customers.filter("companyname is not null").select(
            normal_name("companyname").alias("b"), rtrim_blanks("customerid").alias("customerid")),
        F.levenshtein("a", "b") <= distance).withColumn("distance", F.levenshtein("a", "b"))
    found = {}
    for r in pairs.collect():
        kept = found.setdefault(r.seq, (r.distance, r.who, set()))
        if r.distance < kept[0]:
            kept = found[r.seq] = (r.distance, r.who, set())
        if r.distance == kept[0]:
            kept[2].add(r.customerid)
    return {(seq, who, min(ids), d, len(ids)) for seq, (d, who, ids) in found.items()}


def test_near_names_equal_comparing_all(spark, odd_dir):
    refused = sales_queries.validate_sale_requests(spark, odd_dir).filter("status = 'unknown_customer'")
    raw = RawTables(spark, odd_dir)
    requests = raw.sale_requests.join(refused, "seq", "left_semi").filter("who is not null")
    found = sales_queries.likely_customers(spark, odd_dir).collect()
    assert {tuple(r) for r in found} == nearest_plainly(requests, raw.customers) and found


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("abé ", max_size=6), min_size=1, max_size=12), st.lists(st.text("abé ", max_size=6), min_size=1, max_size=12))
def test_near_short_names(spark, asked, known):
    requests = spark.createDataFrame(list(enumerate(asked)), "seq long, who string")
    customers = spark.createDataFrame([(f"C{k} ", c) for k, c in enumerate(known)], "customerid string, companyname string")
    assert {tuple(r) for r in names.likely_customers(requests, customers).collect()} == nearest_plainly(requests, customers)


def test_no_task_gets_a_whole_index_of_names(spark, odd_dir, capsys):
    names.likely_customers(RawTables(spark, odd_dir).sale_requests, RawTables(spark, odd_dir).customers).explain()
    plan = capsys.readouterr().out
    meeting = [line for line in plan.splitlines() if "Join [key#" in line]
    assert len(meeting) == 1 and "SortMergeJoin" in meeting[0]


def test_customers_roll_up_within_five_percent(spark, odd_dir):
    found = {(r.year, r.month, r["product"]): r.customers for r in stored_star.customer_reach(spark, odd_dir).collect()}
    rows = star_queries.fact_of(spark, odd_dir).filter("customerid is not null and orderdate is not null").select(
        F.year("orderdate"), F.month("orderdate"), "productid", "customerid").distinct().collect()
    exact = {}
    for y, m, p, customer in rows:
        for key in ((y, m, p), (y, None, p), (None, None, p), (y, m, None), (y, None, None), (None, None, None)):
            exact.setdefault(key, set()).add(customer)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(c)) <= 0.05 * len(c) for k, c in exact.items())


def test_shipping_risk_beats_the_average(spark):
    rows = analytics_queries.late_shipment_risk(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).toPandas()
    late = rows["late"].astype(float)
    assert len(rows) >= 200 and rows["late_risk"].between(0, 1).all() and rows["orderid"].is_unique
    assert ((rows["late_risk"] - late)**2).mean() < late.mean() * (1 - late.mean())


def test_shipping_risk_ignores_what_comes_later(spark, odd_dir):
    day = datetime.date(2024, 7, 1)
    orders = current_orders(RawTables(spark, odd_dir).order_headers)
    changed = orders.filter(F.col("orderdate") <= F.lit(day)).withColumn(
        "shippeddate", F.when(F.col("shippeddate") <= F.lit(day), F.col("shippeddate")))
    one, two = ({r.orderid: r.late_risk for r in lateness.late_shipment_risk(o, day).collect()} for o in (orders, changed))
    assert one == two and one


def test_open_shares_of_a_few_orders(spark):
    d = datetime.date
    orders = spark.createDataFrame(
        [(1, d(2024, 1, 1), d(2024, 1, 2)), (2, d(2024, 1, 1), d(2024, 1, 3)), (3, d(2024, 1, 2), None), (4, None, None)],
        "orderid long, orderdate date, shippeddate date")
    assert lateness.open_shares(orders, d(2024, 1, 5)) == pytest.approx([1, 2 / 3, 1 / 3, 1 / 3])
    assert lateness.open_shares(orders.limit(0), d(2024, 1, 5)) == []
