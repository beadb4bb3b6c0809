"""Sale processing against hand-built requests and a plain sequential loop."""

import random

from pyspark.sql import functions as F

REQUEST_DDL = "seq BIGINT, who STRING, what STRING, price DOUBLE, quantity INT, e_id BIGINT"
CUSTOMER_DDL = "customerid STRING, companyname STRING"
PRODUCT_DDL = "productid BIGINT, productname STRING, unitsinstock INT, discontinued INT"


def _frames(spark, requests, customers, products, employees=(5,)):
    return (spark.createDataFrame(requests, REQUEST_DDL),
            spark.createDataFrame(customers, CUSTOMER_DDL),
            spark.createDataFrame(products, PRODUCT_DDL),
            spark.createDataFrame([(e,) for e in employees], "employeeid BIGINT"))


def _sequential(requests, stock, guarded):
    """Plain loop: record sales one at a time in seq order."""
    out, next_key, stock = {}, 100, dict(stock)
    for seq, _, what, price, qty, _ in sorted(requests):
        s = stock[what]
        if guarded and s is not None and s - qty < 0:
            out[seq] = ("insufficient_stock", None, s)
            continue
        next_key += 1
        stock[what] = None if s is None else s - qty
        out[seq] = ("accepted", next_key, stock[what])
    return out


def test_bucketed_numbering_and_running_total_across_many_buckets(spark, monkeypatch):
    from orderlake.operators import sequence
    monkeypatch.setattr(sequence, "ROWS_PER_BUCKET", 7)
    rnd = random.Random(3)
    seqs = sorted(rnd.sample(range(1, 10000), 300))
    rows = [(s, rnd.choice([1, 2, 3]), rnd.randint(-3, 9)) for s in seqs]
    df = spark.createDataFrame(rows, "seq BIGINT, k INT, v INT")
    numbered = sequence.number_rows(df, "seq", F.col("v") > 0, 10, "n")
    got = {r["seq"]: r["n"] for r in numbered.collect()}
    expected, n = {}, 10
    for s, _, v in rows:
        if v > 0:
            n += 1
        expected[s] = n if v > 0 else None
    assert got == expected
    totals = sequence.running_total(df, "k", "seq", F.col("v").cast("bigint"), "t")
    got_t = {r["seq"]: r["t"] for r in totals.collect()}
    acc, want_t = {}, {}
    for s, k, v in rows:
        acc[k] = acc.get(k, 0) + v
        want_t[s] = acc[k]
    assert got_t == want_t


def test_posting_writes_orders_lines_and_closing_stock(spark, small_dir, scratch):
    from orderlake.plans import sales_queries
    out = f"{scratch}/posted"
    outcomes = sales_queries.run_guarded_sales(spark, small_dir, out, with_restocks=True)
    accepted = outcomes.filter("status = 'accepted'")
    orders = spark.read.parquet(f"{out}/orders")
    lines = spark.read.parquet(f"{out}/order_details")
    assert orders.count() == lines.count() == accepted.count()
    assert orders.select("orderid").distinct().count() == orders.count()
    assert {r["orderdate"].isoformat() for r in orders.select("orderdate").distinct().collect()} \
        == {"2020-11-09"}
    assert lines.filter("discount <> 0").count() == 0
    assert orders.filter("shipvia IS NOT NULL OR freight IS NOT NULL").count() == 0
    products = spark.read.parquet(f"{out}/products")
    raw_products = spark.read.parquet(f"{small_dir}/products.parquet")
    assert products.count() == raw_products.count()
    closing = spark.read.parquet(f"{out}/closing")
    joined = products.join(closing, "productid")
    assert joined.filter(~F.col("unitsinstock").eqNullSafe(F.col("closing_stock"))).count() == 0
    first = sorted(tuple(r) for r in accepted.select("seq", "orderid").collect())
    again = sales_queries.run_guarded_sales(spark, small_dir, out, with_restocks=True)
    assert sorted(tuple(r) for r in again.filter("status = 'accepted'").select("seq", "orderid")
                  .collect()) == first


def test_an_outlying_value_leaves_numbering_spread_out(spark, monkeypatch):
    from orderlake.operators import sequence
    monkeypatch.setattr(sequence, "ROWS_PER_BUCKET", 50)
    rows = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id BIGINT"))
    largest = sequence.with_buckets(rows, "id").groupBy("_bucket").count().agg(F.max("count")).first()[0]
    assert largest < 400
    numbered = sequence.number_rows(rows, "id", F.col("id") % 3 == 0, 7, "n").filter("n is not null")
    got = [r["n"] for r in numbered.orderBy("id").collect()]
    assert got == list(range(8, 8 + len(got))) and len(got) == 3334
