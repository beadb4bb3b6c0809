"""Loading and checking move rows once, by key, and sum up nothing before."""

import re

from orderlake import session
from orderlake.operators import ingest, star


def _lines(spark):
    return spark.createDataFrame(
        [(1, 7, 2.0, 3, 0.0), (1, 7, 2.0, 3, 0.0), (1, 8, 2.0, 3, 0.0), (1, 8, 2.0, 4, 0.0), (1, 9, None, 1, 0.0),
         (1, 9, 5.0, 1, 0.0), (2, 7, 2.0, 3, 0.0), (2, 7, 2.0, 4, 0.0), (1, 5, 2.0, 40000, 0.0), (1, 6, 2.0, 1, 0.0)],
        "orderid long, productid long, unitprice double, quantity int, discount double")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_judged_by_the_first_rule_they_break(spark):
    loaded = ingest.ingest_order_details(_lines(spark), spark.createDataFrame([(1,), (1,)], "orderid long"),
                                         spark.createDataFrame([(7,), (8,), (9,), (5,)], "productid long"))
    assert sorted((r.orderid, r.productid, r.quantity) for r in loaded.accepted.collect()) == [(1, 7, 3), (1, 9, 1)]
    assert sorted((r.orderid, r.productid, r.rule) for r in loaded.quarantine.collect()) == [
        (1, 5, "out_of_range:quantity"), (1, 6, "unknown_product"), (1, 8, "duplicate_key"), (1, 8, "duplicate_key"),
        (1, 9, "not_null:unitprice"), (2, 7, "unknown_order"), (2, 7, "unknown_order")]
    assert len(re.findall(r"Exchange hashpartitioning\(orderid#\d+L?, \d+\), REPARTITION_BY_COL", _plan(loaded.accepted))) == 2


def test_distinct_lines_are_not_gathered_in_memory(spark):
    plan = _plan(star.distinct_lines(_lines(spark)))
    assert "Aggregate" not in plan and plan.count("Exchange") == 1


def test_more_lines_get_more_tasks(spark, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = spark.range(40 * usual).selectExpr("id % 97 as orderid", "id as productid")
    expected = sorted(map(tuple, star.distinct_lines(lines).collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    found = star.distinct_lines(lines.union(lines))
    assert found.rdd.getNumPartitions() == 8 * usual
    assert sorted(map(tuple, found.collect())) == expected
