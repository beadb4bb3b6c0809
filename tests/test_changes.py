"""Change-feed merge against a brute-force replay, and bulk row changes."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.model import TEXT_LENGTHS
from orderlake.operators import changes, ingest
from orderlake.sources.raw import RawTables
from tests.oracle import duckdb_rows

COLS = ["customerid", "companyname", "contactname", "contacttitle", "address", "city",
        "region", "postalcode", "country", "phone", "fax"]


def _bad(image):
    if image[0] is None or image[1] is None:
        return True
    for c, n in TEXT_LENGTHS["customers"].items():
        v = image[COLS.index(c)]
        if v is not None and len(v.rstrip(" ")) > n:
            return True
    return False


def replay(base):
    """Apply the feed one change at a time with plain Python."""
    table = {r[0]: list(r) for r in duckdb_rows(base, "SELECT * FROM customers")}
    raw = duckdb_rows(base, "SELECT DISTINCT * FROM customers")
    by_key = {}
    for r in raw:
        key = r[0].rstrip(" ")
        by_key.setdefault(key, set()).add((key,) + tuple(r[1:]))
    table = {}
    for key, rows in by_key.items():
        good = [r for r in rows if not _bad(list(r))]
        if len(good) == 1 and len(rows) == len(good):
            table[key] = list(good[0])
        elif len(good) == 1:
            table[key] = list(good[0])
    ordered = {r[0] for r in duckdb_rows(
        base, "SELECT DISTINCT rtrim(customerid) FROM order_headers WHERE customerid IS NOT NULL")}
    feed = duckdb_rows(base, f"SELECT DISTINCT change_id, op, {', '.join(COLS)}, changed_at "
                             "FROM customer_changes")
    for row in sorted(feed, key=lambda r: (r[-1], r[0])):
        op = (row[1] or "").strip().lower()
        image = [row[2].rstrip(" ")] + list(row[3:-1])
        key = image[0]
        if op == "insert" and key not in table and not _bad(image):
            table[key] = image
        elif op == "update" and key in table and not _bad(image):
            table[key] = image
        elif op == "delete" and key in table and key not in ordered:
            del table[key]
    return sorted(tuple(v) for v in table.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = RawTables(spark, base)
    typed = ingest.ingest_customers(raw.customers).accepted
    table, quarantine = changes.apply_customer_changes(typed, raw.customer_changes,
                                                       raw.order_headers)
    got = sorted(tuple(r) for r in table.collect())
    assert got == replay(base)
    invalid = duckdb_rows(base, "SELECT count(DISTINCT change_id) FROM customer_changes "
                                "WHERE lower(trim(op)) NOT IN ('insert', 'update', 'delete')")[0][0]
    assert quarantine.filter(F.col("reason") == "invalid_op").count() == invalid
    again, _ = changes.apply_customer_changes(table, raw.customer_changes, raw.order_headers)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_bulk_insert_update_delete(spark):
    table = spark.createDataFrame([], "customerid STRING, companyname STRING, contactname STRING")
    table = changes.insert_named(table, spark.createDataFrame([("1", "Acme")],
                                                             "customerid STRING, companyname STRING"))
    assert [tuple(r) for r in table.collect()] == [("1", "Acme", None)]
    table = changes.update_where(table, "contactname", "Ann", F.col("customerid") == "1")
    assert table.first()["contactname"] == "Ann"
    table = changes.insert_positional(table, spark.createDataFrame([("2", None, "Bo")],
                                                                   "a STRING, b STRING, c STRING"))
    # A null predicate (companyname is null for key 2) keeps the row unchanged.
    kept = changes.update_where(table, "contactname", "X", F.col("companyname") == "Acme")
    assert {r["customerid"]: r["contactname"] for r in kept.collect()} == {"1": "X", "2": "Bo"}
    remaining = changes.delete_where(table, F.col("companyname") == "Acme")
    assert [r["customerid"] for r in remaining.collect()] == ["2"]
    assert changes.delete_where(remaining, F.col("customerid") == "2").count() == 0


def test_relative_update_and_next_keys(spark):
    stock = spark.createDataFrame([(1, 10), (2, None), (3, 5)], "productid BIGINT, units INT")
    deltas = spark.createDataFrame([(1, 3), (1, 4), (2, 1)], "productid BIGINT, delta INT")
    out = {r[0]: r[1] for r in changes.update_relative(stock, "productid", "units", deltas).collect()}
    assert out == {1: 3, 2: None, 3: 5}
    existing = spark.createDataFrame([(7,), (9,)], "orderid BIGINT")
    rows = spark.createDataFrame([(30,), (10,), (20,)], "seq BIGINT")
    keyed = {r["seq"]: r["orderid"] for r in changes.next_keys(existing, "orderid", rows, "seq").collect()}
    assert keyed == {10: 10, 20: 11, 30: 12}


def test_blocked_deletes(spark):
    parent = spark.createDataFrame([("A",), ("B",), (None,)], "k STRING")
    child = spark.createDataFrame([("A",), (None,)], "k STRING")
    blocked = changes.blocked_deletes(parent, F.lit(True), "k", child, "k")
    assert [r["k"] for r in blocked.collect()] == ["A"]


def test_history_agrees_with_replay_at_every_moment(spark, odd_dir):
    """The versions that hold now are the merged customers, and versions of a customer never overlap."""
    raw = RawTables(spark, odd_dir)
    typed = ingest.ingest_customers(raw.customers).accepted
    history = changes.customer_history(typed, raw.customer_changes, raw.order_headers).collect()
    now = sorted((r["customerid"], r["companyname"], r["region"], r["city"]) for r in history if r["valid_to"] is None)
    assert now == sorted((r[0], r[1], r[6], r[5]) for r in replay(odd_dir))
    by_key = {}
    for r in sorted(history, key=lambda r: (r["customerid"], r["version"])):
        by_key.setdefault(r["customerid"], []).append(r)
    for rows in by_key.values():
        assert [r["version"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["valid_to"] <= b["valid_from"] for a, b in zip(rows, rows[1:]))
    # Each order against a plain search through its customer's versions.
    from orderlake.operators.versions import current_orders
    orders = current_orders(raw.order_headers)
    moment = F.col("orderdate").cast("timestamp")
    asked = {r["orderid"]: r for r in orders.select("orderid", "customerid", moment.alias("at")).collect()}
    table = spark.createDataFrame(history)
    found = changes.orders_with_customer_then(orders, table).collect()
    assert len(found) == len(asked)
    for r in found:
        at = asked[r["orderid"]]["at"]
        want = [v["version"] for v in by_key.get(r["customerid"], []) if at is not None
                and (v["valid_from"] is None or v["valid_from"] <= at)
                and (v["valid_to"] is None or v["valid_to"] > at)]
        assert [r["version"]] == (want or [None])


def test_changes_are_decided_without_python(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    plan = changes.decided_changes(ingest.ingest_customers(raw.customers).accepted, raw.customer_changes,
                                   raw.order_headers)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
