"""Recommendations equal a plain count over all orders; lifetime values beat repeating last year's value."""

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import lifetime, recommend, star
from orderlake.plans import analytics_queries
from orderlake.sources.raw import RawTables


def recommended_plainly(fact, active, top=5):
    orders, bought = defaultdict(set), defaultdict(set)
    for customer, order, product in fact:
        orders[order].add(product)
        if customer is not None:
            bought[customer].add(product)
    together = defaultdict(Counter)
    for products in orders.values():
        for p in products:
            together[p].update(products - {p})
    out = set()
    for customer, products in bought.items():
        scores = Counter()
        for p in products:
            scores.update(together[p])
        best = sorted((-n, p) for p, n in scores.items() if p in active and p not in products)[:top]
        out |= {(customer, rank, p, -n) for rank, (n, p) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block, piece", [(512, 200_000), (300, 150)])
def test_recommendations_equal_plain_counting(spark, odd_dir, monkeypatch, block, piece):
    monkeypatch.setattr(recommend, "BLOCK", block)
    monkeypatch.setattr(recommend, "SLICE", piece)
    raw = RawTables(spark, odd_dir)
    fact = star.orderline_fact(raw.order_headers, raw.order_details)
    if block == 300:
        fact = fact.filter("orderid % 5 = 0")  # few purchases, yet in many slices
    active = {r[0] for r in raw.products.filter("discontinued = 0").select("productid").collect()}
    found = [tuple(r) for r in recommend.recommend_products(fact, raw.products).collect()]
    assert set(found) == recommended_plainly(fact.select("customerid", "orderid", "productid").collect(), active)
    assert len(found) == len(set(found))


def test_nothing_to_recommend(spark):
    fact = spark.createDataFrame([("a", 1, 1), (None, 2, 1), (None, 2, 2), ("b", 3, 9)], "customerid string, orderid long, productid long")
    products = spark.createDataFrame([(1, 0), (2, 1)], "productid long, discontinued int")
    assert recommend.recommend_products(fact, products).collect() == []
    products = spark.createDataFrame([(1, 0), (2, 0)], "productid long, discontinued int")
    assert [tuple(r) for r in recommend.recommend_products(fact, products).collect()] == [("a", 1, 2, 1)]
    assert recommend.recommend_products(fact.limit(0), products.limit(0)).collect() == []


def test_backtest_beats_last_years_value(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = analytics_queries.customer_lifetime_value(spark, base).toPandas().set_index("customerid")
    raw = RawTables(spark, base)
    fact = star.orderline_fact(raw.order_headers, raw.order_details)
    year = fact.filter("orderdate >= date'2023-01-01' and orderdate < date'2024-01-01'").groupBy("customerid").agg(
        F.sum(F.col("unitprice") * F.col("quantity")).cast("double").alias("value")).toPandas().set_index("customerid")
    naive = year["value"].reindex(rows.index).fillna(0)
    actual = rows["actual_value"].astype(float)
    assert (rows["backtest_value"] - actual).abs().sum() < (naive - actual).abs().sum()
    assert (rows[["expected_value", "backtest_value"]] >= 0).all().all() and len(rows) >= 1000


def test_backtest_is_the_estimate_of_a_year_ago(spark):
    day = datetime.date
    customers = spark.createDataFrame([("a",), ("b",), ("c",)], "customerid string")
    orders = spark.createDataFrame(
        [(1, "a", day(2022, 5, 1)), (2, "a", day(2023, 5, 1)), (3, "b", day(2023, 6, 1)), (4, "a", day(2024, 2, 1)),
         (5, "b", day(2025, 1, 1)), (6, "b", None), (7, None, day(2023, 1, 1)), (8, "c", day(2023, 1, 1))],
        "orderid long, customerid string, orderdate date")
    details = spark.createDataFrame([(k, 10.0, k) for k in range(1, 8)], "orderid long, unitprice double, quantity int")
    details = details.withColumn("unitprice", F.col("unitprice").cast("decimal(12,2)"))
    now = {r.customerid: r for r in lifetime.customer_lifetime_value(customers, orders, details).collect()}
    then = {r.customerid: r for r in lifetime.customer_lifetime_value(customers, orders, details, day(2024, 1, 1)).collect()}
    assert {c: r.backtest_value for c, r in now.items()} == pytest.approx({c: r.expected_value for c, r in then.items()})
    assert {c: (r.orders, r.avg_order_value, float(r.actual_value)) for c, r in now.items()} == {
        "a": (3, pytest.approx(70 / 3), 40.0), "b": (1, 30.0, 0.0), "c": (0, None, 0.0)}
    empty = lifetime.customer_lifetime_value(customers, orders.limit(0), details).collect()
    assert [(r.orders, r.expected_value) for r in empty] == [(0, 0.0)] * 3


def test_lines_are_added_up_once(spark, capsys):
    customers = spark.createDataFrame([("a",)], "customerid string")
    orders = spark.createDataFrame([(1, "a", datetime.date(2023, 5, 1))], "orderid long, customerid string, orderdate date")
    details = spark.createDataFrame([(1, 10.0, 2)], "orderid long, unitprice double, quantity int")
    lifetime.customer_lifetime_value(customers, orders, details).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "unitprice" not in plan
