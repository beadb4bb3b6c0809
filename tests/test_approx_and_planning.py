"""Approximate queries stay within their stated bounds; planning outputs hold their laws."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import approx, planning, star
from orderlake.sources.raw import RawTables
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _fact(spark, base):
    raw = RawTables(spark, base)
    return star.orderline_fact(raw.order_headers, raw.order_details)


def test_distinct_customers_within_five_percent(spark, base):
    got = {(r["year"], r["month"]): r["customers"] for r in
           approx.approx_distinct_customers_by_month(RawTables(spark, base).order_headers).collect()}
    exact = {(y, m): n for y, m, n in duckdb_rows(base, """
        SELECT year(orderdate), month(orderdate), count(DISTINCT rtrim(customerid))
        FROM order_headers WHERE orderdate IS NOT NULL AND customerid IS NOT NULL GROUP BY ALL""")}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantity_percentiles_within_rank_error(spark, base):
    fact = _fact(spark, base)
    got = {r["productid"]: r for r in approx.approx_quantity_percentiles(fact).collect()}
    values = {}
    for pid, q in fact.filter(F.col("quantity").isNotNull()).select("productid", "quantity").collect():
        values.setdefault(pid, []).append(q)
    assert got.keys() == values.keys()
    for pid, qs in values.items():
        qs.sort()
        n = len(qs)
        assert got[pid]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[pid][col]
            assert v in qs
            below = sum(1 for x in qs if x < v)
            upto = sum(1 for x in qs if x <= v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_top_products_threshold_and_accuracy(spark, base):
    fact = _fact(spark, base)
    n = fact.count()
    exact = {r["productid"]: r["count"] for r in fact.groupBy("productid").count().collect()}
    got = {r["productid"]: r for r in approx.approx_top_products(fact).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r["lines"] - exact[pid]) <= 0.01 * exact[pid]
        assert abs(r["share"] - exact[pid] / n) <= 0.01 * exact[pid] / n


def test_forecast_matches_direct_computation(spark, base):
    fact = _fact(spark, base)
    out = planning.monthly_demand_forecast(fact, horizon=2).collect()
    rows = fact.filter(F.col("orderdate").isNotNull()).select("productid", "orderdate").collect()
    yms = [d.year * 12 + d.month - 1 for _, d in rows]
    lo, hi = min(yms), max(yms)
    per_month = {}
    for (pid, _), ym in zip(rows, yms):
        per_month[ym % 12] = per_month.get(ym % 12, 0) + 1
    mean = len(rows) / (hi - lo + 1)
    recent = {}
    for (pid, _), ym in zip(rows, yms):
        recent.setdefault(pid, 0)
        if ym > hi - 12:
            recent[pid] += 1
    assert {r["productid"] for r in out} == set(recent)
    for r in out:
        target = hi + r["horizon"]
        occurrences = sum(1 for ym in range(lo, hi + 1) if ym % 12 == target % 12)
        index = per_month.get(target % 12, 0) / occurrences / mean
        assert (r["year"], r["month"]) == (target // 12, target % 12 + 1)
        assert r["forecast_lines"] == pytest.approx(recent[r["productid"]] / 12 * index)


def test_segments_scores_are_monotone(spark, base):
    fact = _fact(spark, base)
    nobody = spark.createDataFrame([("NEVER BOUGHT",)], "customerid string")
    customers = fact.select("customerid").dropna().distinct().unionByName(nobody)
    seg = planning.customer_segments(fact, customers).collect()
    assert [r["segment"] for r in seg if r["customerid"] == "NEVER BOUGHT"] == ["no_orders"]
    assert len({r["customerid"] for r in seg}) == len(seg)
    by_f = sorted(seg, key=lambda r: r["frequency"])
    assert all(a["f_score"] <= b["f_score"] for a, b in zip(by_f, by_f[1:]))
    by_r = sorted((r for r in seg if r["recency_days"] is not None), key=lambda r: r["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(by_r, by_r[1:]))
    assert {r["segment"] for r in seg} <= {"champions", "cannot_lose", "loyal", "new",
                                           "at_risk", "lost", "potential", "no_orders"}


def test_forecast_beats_baselines_on_held_out_months(spark):
    """Forecast the last three months from the rest and score against what happened."""
    raw = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    fact = star.orderline_fact(raw.order_headers, raw.order_details)
    ym = F.year("orderdate") * 12 + F.month("orderdate") - 1
    last = fact.agg(F.max(ym)).first()[0]
    forecast = planning.monthly_demand_forecast(fact.filter(ym <= last - 3), 3)
    actual = (fact.filter(ym > last - 3)
              .groupBy("productid", F.year("orderdate").alias("year"),
                       F.month("orderdate").alias("month")).count())
    scored = (forecast.join(actual, ["productid", "year", "month"], "left")
              .fillna(0, ["count"])
              .agg(F.avg(F.abs(F.col("forecast_lines") - F.col("count"))).alias("model"),
                   F.avg(F.abs(F.col("level") - F.col("count"))).alias("level_only"),
                   F.avg(F.col("count")).alias("zero")).first())
    assert scored["model"] < scored["zero"]
    assert scored["model"] <= scored["level_only"]


def test_forecast_covers_active_products_only(spark, base):
    from orderlake.plans.analytics_queries import monthly_demand_forecast
    active = {r[0] for r in RawTables(spark, base).products.filter("discontinued = 0").select("productid").collect()}
    found = {r["productid"] for r in monthly_demand_forecast(spark, base).select("productid").collect()}
    assert found and found <= active
