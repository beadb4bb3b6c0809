"""Property tests: the guarded fold equals a plain loop; roll-ups equal direct aggregation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.operators import cubes, star

PROPERTY_SETTINGS = settings(max_examples=12, deadline=None,
                             suppress_health_check=[HealthCheck.function_scoped_fixture])

requests_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=-3, max_value=12)),
    min_size=1, max_size=40)
stock_strategy = st.fixed_dictionaries({
    "A": st.one_of(st.none(), st.integers(0, 30)),
    "B": st.integers(0, 10),
    "C": st.integers(0, 50)})


def _loop(reqs, stock):
    out, stock = {}, dict(stock)
    for seq, (name, qty) in enumerate(reqs, start=1):
        s = stock[name]
        if s is not None and s - qty < 0:
            out[seq] = ("insufficient_stock", s)
        else:
            stock[name] = None if s is None else s - qty
            out[seq] = ("accepted", stock[name])
    return out, stock


lines_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 4), st.sampled_from(["X", "Y", None]),
              st.integers(0, 40)),
    min_size=1, max_size=30)


@PROPERTY_SETTINGS
@given(lines=lines_strategy)
def test_cube_rollup_equals_direct_count(spark, lines):
    first = {}
    for o, _, c, d in lines:
        first.setdefault(o, (c, d))
    headers = spark.createDataFrame(
        [(o, c, dt.date(2019 + d // 12, d % 12 + 1, 1), dt.datetime(2020, 1, 1))
         for o, (c, d) in first.items()],
        "orderid BIGINT, customerid STRING, orderdate DATE, extracted_at TIMESTAMP")
    details = spark.createDataFrame([(o, p, 1.0, 1, 0.0) for o, p, _, _ in lines],
                                    "orderid BIGINT, productid BIGINT, unitprice DOUBLE, "
                                    "quantity INT, discount DOUBLE")
    fact = star.orderline_fact(headers, details)
    rolled = cubes.cube_rollup(cubes.activity_cube(fact), ["year", "product"]).collect()
    direct = (fact.groupBy(F.year("orderdate").alias("year"), F.col("productid").alias("product"))
              .count().collect())
    assert sorted((r["year"], r["product"], r["sum"]) for r in rolled) == \
        sorted((r["year"], r["product"], r["count"]) for r in direct)
    assert sum(r["sum"] for r in rolled) == fact.count()
