"""Merged accounts and cancelled sales against plain loops over the same rows."""

from collections import defaultdict

from orderlake.operators import reports
from orderlake.plans import quality_queries, stored_model
from orderlake.sources.catalog import folder_namespace
from orderlake.sources.raw import RawTables


def test_one_account_stays_for_each_company(spark, odd_dir):
    customers = quality_queries.ingest_customers(spark, odd_dir).collect()
    before = {r.orderid: r.customerid for r in quality_queries.ingest_order_headers(spark, odd_dir).collect()}
    groups = defaultdict(list)
    for r in customers:
        groups[r.companyname].append(r.customerid)
    assert any(len(ids) > 1 for ids in groups.values())
    kept = {i: min(ids) for ids in groups.values() for i in ids}
    expected = {(min(ids), name, len(ids) - 1, sum(c in ids and c != min(ids) for c in before.values()),
                 sum(c in ids for c in before.values())) for name, ids in groups.items()}
    assert {tuple(r) for r in stored_model.merge_repeated_customers(spark, odd_dir).collect()} == expected
    database = folder_namespace("merged_accounts", odd_dir)
    after = {r.orderid: r.customerid for r in spark.table(f"{database}.orders").collect()}
    assert after == {o: kept.get(c, c) for o, c in before.items()}
    assert {r.customerid for r in spark.table(f"{database}.customers").collect()} == set(kept.values())
    assert stored_model.merge_accounts(spark, database).filter("merged > 0 or moved_orders > 0").count() == 0


def test_repeated_sales_are_cancelled_once(spark, small_dir):
    found = [r.asDict() for r in stored_model.cancel_retried_sales(spark, small_dir).collect()]
    database = folder_namespace("cancelled", small_dir)
    raw = RawTables(spark, small_dir)
    outcomes = {r.seq: r for r in spark.table(f"{database}.sale_outcomes").collect()}
    stock = {r.productid: r.closing_stock for r in spark.table(f"{database}.closing_stock").collect()}
    names = {r.productid: r.productname for r in raw.products.collect()}
    resets = defaultdict(list)
    for r in raw.restocks.collect():
        resets[r.productname].append(r.after_seq)
    chains = defaultdict(dict)
    for r in reports.retried_requests(raw.sale_requests).collect():
        chains[r.first_seq] |= {1: r.first_seq, r.attempt: r.seq}
    expected = {}
    for chain in chains.values():
        sales = [outcomes[chain[k]] for k in sorted(chain) if outcomes[chain[k]].status == "accepted"]
        for sale in sales[1:]:
            expected[sale.orderid] = (sale.seq, sales[0].orderid, sale.productid, sale.quantity)
            if stock[sale.productid] is not None and all(at < sale.seq for at in resets[names[sale.productid]]):
                stock[sale.productid] += sale.quantity
    assert expected and len(found) == len(expected)
    assert {r["orderid"]: (r["seq"], r["kept_orderid"], r["productid"], r["quantity"]) for r in found} == expected
    assert all(r["unitsinstock"] == stock[r["productid"]] for r in found)
    products = {r.productid: r.unitsinstock for r in spark.table(f"{database}.products").collect()}
    assert all(products[r["productid"]] == r["unitsinstock"] for r in found if r["productid"] in products)
    for table in ("orders", "order_details"):
        assert not {r.orderid for r in spark.table(f"{database}.{table}").collect()} & set(expected)
    assert stored_model.cancel_repeats(raw.sale_requests, raw.restocks, raw.products, database).count() == 0
