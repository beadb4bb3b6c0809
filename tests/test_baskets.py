"""Baskets hold each product once, and pairs are counted per basket."""

from orderlake.operators import recommend, reports
from orderlake.operators.baskets import baskets, pairs_together

LINES = [(1, 5), (1, 3), (1, 3), (1, 9), (2, 3), (2, 5), (3, 5), (4, None)]


def test_pairs_are_counted_once_for_each_basket(spark):
    orders = baskets(spark.createDataFrame(LINES, "orderid long, productid long"))
    assert sorted(tuple(r) for r in orders.collect()) == [(1, [3, 5, 9]), (2, [3, 5]), (3, [5])]
    assert sorted(tuple(r) for r in pairs_together(orders).collect()) == [(3, 5, 2), (3, 9, 1), (5, 9, 1)]


def test_a_candidate_brings_all_its_counts_in_one_row(spark):
    orders = baskets(spark.createDataFrame(LINES, "orderid long, productid long"))
    rows = recommend.bought_together(orders).collect()
    assert {r.candidate: dict(zip(r.products, r.orders)) for r in rows} == {3: {5: 2, 9: 1}, 5: {3: 2, 9: 1}, 9: {3: 1, 5: 1}}
    assert len(rows) == 3


def test_frequent_pairs_are_found_without_joining_lines_to_lines(spark):
    lines = spark.createDataFrame(LINES, "orderid long, productid long")
    found = reports.frequent_product_pairs(lines, 2)
    assert [tuple(r) for r in found.collect()] == [(3, 5, 2, 2 / 3, 1.0, 2 / 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Join" in row and "orderid" in row for row in plan.splitlines())
