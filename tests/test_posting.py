"""Loading exports one after another, and posting again after the requests have changed."""

from collections import Counter

from pyspark.sql import functions as F

from orderlake.plans import stored_model
from orderlake.sources.catalog import folder_namespace, open_namespace
from orderlake.sources.raw import RawTables


def loaded_plainly(headers, customers, employees, stored):
    """The load log and stored orders of a loop over files and their rows."""
    log, kept = {}, dict(stored)
    for row in sorted(headers, key=lambda r: r.extracted_at):
        day = log.setdefault(row.extracted_at.date(), Counter())
        day["rows"] += 1
        if ((row.customerid is not None and row.customerid.rstrip(" ") not in customers)
                or (row.employeeid is not None and row.employeeid not in employees)
                or (row.shipvia is not None and not -32768 <= row.shipvia <= 32767)):
            day["rejected"] += 1
        elif row.orderid in kept:
            day["refused"] += 1
        else:
            kept[row.orderid] = row.extracted_at
            day["appended"] += 1
    return {(d, n["rows"], n["rejected"], n["refused"], n["appended"]) for d, n in log.items()}, kept


def test_exports_load_like_file_after_file(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    args = (raw.order_headers.collect(), {r[0].rstrip(" ") for r in raw.customers.select("customerid").collect()},
            {r[0] for r in raw.employees.select("employeeid").collect()})
    log, kept = loaded_plainly(*args, {})
    assert {tuple(r) for r in stored_model.load_order_exports(spark, odd_dir).collect()} == log
    database = folder_namespace("exports", odd_dir)
    stored = spark.table(f"{database}.orders").select("orderid", "extracted_at")
    assert sorted(map(tuple, stored.collect())) == sorted(kept.items())
    refused = spark.table(f"{database}.orders_quarantine").agg(F.sum("copies")).first()[0]
    assert refused == sum(rows - appended for _, rows, _, _, appended in log)
    # A second load appends nothing; a load of new orders appends those alone.
    again = stored_model.append_order_exports(raw.order_headers, raw.customers, raw.employees, database)
    assert {tuple(r) for r in again.collect()} == loaded_plainly(*args, kept)[0]
    assert again.agg(F.sum("appended")).first()[0] == 0 and stored.count() == len(kept)


def test_posting_again_follows_new_requests(spark, small_dir, scratch):
    raw = RawTables(spark, small_dir)
    for name in ("customers", "employees", "products", "order_headers"):
        getattr(raw, name).write.parquet(f"{scratch}/{name}.parquet")
    requests = raw.sale_requests
    cut = requests.agg(F.min("seq")).first()[0] + 20
    requests.filter(F.col("seq") > cut).write.parquet(f"{scratch}/sale_requests.parquet")
    database = folder_namespace("guarded_sales", scratch)
    stored_model.record_sales_guarded(spark, scratch)
    requests.filter(F.col("seq") <= cut).write.mode("append").parquet(f"{scratch}/sale_requests.parquet")
    outcomes = stored_model.record_sales_guarded(spark, scratch).filter("status = 'accepted'")
    orders, lines = (spark.table(f"{database}.{t}") for t in ("orders", "order_details"))
    assert sorted(map(tuple, orders.select("orderid", "customerid").collect())) == sorted(
        map(tuple, outcomes.select("orderid", "customerid").collect()))
    assert sorted(map(tuple, lines.select("orderid", "productid").collect())) == sorted(
        map(tuple, outcomes.select("orderid", "productid").collect()))


def test_whole_model_has_a_typed_catalog(spark, odd_dir):
    database = open_namespace(spark, folder_namespace("whole_model", odd_dir))
    kept = []
    for _ in range(2):
        stored_model.run_whole_model(spark, odd_dir)
        kept.append([spark.table(f"{database}.{t}").count() for t in ("products", "products_quarantine", "orders", "order_details")])
    assert kept[0] == kept[1] and sum(kept[0][:2]) == RawTables(spark, odd_dir).products.distinct().count()
    assert dict(spark.table(f"{database}.products").dtypes)["unitprice"] == "decimal(12,2)"
