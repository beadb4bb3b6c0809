"""Hand-built edge cases for the column functions and the operators."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions import columns
from orderlake.operators import cubes, reports, star
from orderlake.plans import report_queries

D = dt.date
HEADER_DDL = ("orderid BIGINT, customerid STRING, employeeid BIGINT, orderdate DATE, "
              "requireddate DATE, shippeddate DATE, shipvia INT, freight DOUBLE, "
              "extracted_at TIMESTAMP")
LINE_DDL = "orderid BIGINT, productid BIGINT, unitprice DOUBLE, quantity INT, discount DOUBLE"


def _headers(spark, rows):
    full = [(o, c, e, d, None, None, 1, 1.0, dt.datetime(2020, 1, 1) + dt.timedelta(hours=v))
            for o, c, e, d, v in rows]
    return spark.createDataFrame(full, HEADER_DDL)


def test_price_band_edges(spark):
    df = spark.createDataFrame([(4.99,), (5.0,), (29.99,), (30.0,), (None,)], "p DOUBLE")
    got = [r[0] for r in df.select(columns.price_band(columns.money("p"))).collect()]
    assert got == ["low", "medium", "medium", "high", "medium"]


def test_year_month_key_is_unpadded(spark):
    df = spark.createDataFrame([(D(1996, 7, 4),), (D(1996, 10, 5),), (None,)], "d DATE")
    assert [r[0] for r in df.select(columns.year_month_key("d")).collect()] == \
        ["19967", "199610", None]


def test_dates_and_photos_parse_strictly(spark):
    df = spark.createDataFrame(
        [("1979-02-28 00:00:00.000", "0x0aFF"), ("1979-02-30 00:00:00.000", "0xABC"),
         ("1979-02-28", "0x"), (None, "0xZZ"), ("unknown", None)], "d STRING, p STRING")
    rows = df.select(columns.export_datetime_to_date("d").alias("d"),
                     columns.bad_export_datetime("d").alias("bad"),
                     columns.decode_hex_photo("p").alias("p"),
                     columns.bad_hex_photo("p").alias("badp")).collect()
    assert [r["d"] for r in rows] == [D(1979, 2, 28), None, None, None, None]
    assert [r["bad"] for r in rows] == [False, True, True, False, True]
    assert [None if r["p"] is None else bytes(r["p"]) for r in rows] == \
        [b"\x0a\xff", None, b"", None, None]
    assert [r["badp"] for r in rows] == [False, True, False, True, False]


def test_too_long_counts_characters_without_trailing_blanks(spark):
    df = spark.createDataFrame([("Émile  ",), ("Émilee",), (None,)], "s STRING")
    assert [r[0] for r in df.select(columns.too_long("s", 5)).collect()] == [False, True, None]


def test_price_cube_collapses_repeats(spark):
    headers = _headers(spark, [(1, "C", 1, D(2020, 3, 1), 0), (2, "C", 1, D(2020, 3, 9), 0)])
    lines = spark.createDataFrame([(1, 7, 5.0, 2, 0.0), (2, 7, 5.0, 2, 0.1)], LINE_DDL)
    cube = cubes.price_cube(star.orderline_fact(headers, lines)).collect()
    assert [(r["month"], r["pricerange"], float(r["total"])) for r in cube] == \
        [("20203", "medium", 10.0)]


def test_month_pooling_against_activity_cube(spark):
    headers = _headers(spark, [(1, "C", 1, D(2019, 7, 1), 0), (2, "C", 1, D(2020, 7, 1), 0)])
    lines = spark.createDataFrame([(1, 7, 1.0, 1, 0.0), (2, 7, 1.0, 1, 0.0)], LINE_DDL)
    fact = star.orderline_fact(headers, lines)
    cube = cubes.activity_cube(fact)
    assert sorted((r["year"], r["howmany"]) for r in cube.collect()) == [(2019, 1), (2020, 1)]
    pooled = cubes.cube_rollup(cube, ["month", "client", "product"]).collect()
    assert [(r["month"], r["sum"]) for r in pooled] == [(7, 2)]


def test_latest_version_wins_and_copies_collapse(spark):
    headers = _headers(spark, [(1, "OLD ", 1, D(2020, 1, 1), 0), (1, "NEW ", 1, D(2020, 2, 1), 5),
                               (1, "NEW ", 1, D(2020, 2, 1), 5)])
    lines = spark.createDataFrame([(1, 7, 1.0, 1, 0.0), (1, 7, 1.0, 1, 0.0), (1, 7, 2.0, 1, 0.0),
                                   (9, 7, 1.0, 1, 0.0)], LINE_DDL)
    fact = star.orderline_fact(headers, lines).collect()
    assert sorted((r["customerid"], r["orderdate"], float(r["unitprice"])) for r in fact) == \
        [("NEW", D(2020, 2, 1), 1.0), ("NEW", D(2020, 2, 1), 2.0)]


def test_sales_by_employee_merges_namesakes(spark):
    headers = _headers(spark, [(1, "C", 1, D(2020, 1, 1), 0), (2, "C", 2, D(2020, 1, 1), 0),
                               (3, "C", None, D(2020, 1, 1), 0), (4, "C", 99, D(2020, 1, 1), 0)])
    employees = spark.createDataFrame([(1, "Ann"), (2, "Ann"), (3, "Bo")],
                                      "employeeid BIGINT, firstname STRING")
    from orderlake.operators.versions import current_orders
    got = reports.sales_by_employee(current_orders(headers), employees).collect()
    assert [tuple(r) for r in got] == [("Ann", 2)]


def test_star_integrity_flags_order_without_customer(spark):
    headers = _headers(spark, [(1, None, 1, D(2020, 1, 1), 0), (2, "GHOST", 1, D(2020, 1, 1), 0)])
    lines = spark.createDataFrame([(1, 7, 1.0, 1, 0.0), (2, 8, 1.0, 1, 0.0)], LINE_DDL)
    fact = star.orderline_fact(headers, lines)
    cdim = spark.createDataFrame([("C",)], "customerid STRING")
    odim = spark.createDataFrame([(1,), (2,)], "orderid BIGINT")
    pdim = spark.createDataFrame([(7,)], "productid BIGINT")
    rules = sorted((r["rule"], r["orderid"]) for r in
                   star.star_integrity(fact, cdim, odim, pdim).collect())
    assert rules == [("missing_customer", 2), ("missing_product", 2), ("null_customer", 1)]


def test_order_history_binds_names_with_apostrophes(spark, odd_dir):
    # Made-up company name with an apostrophe; it matches no customer.
    none = report_queries.customer_order_history(spark, odd_dir, who="O'Neil'); DROP --")
    assert none.count() == 0
    name = (spark.read.parquet(f"{odd_dir}/customers.parquet")
            .filter(F.col("companyname").contains("'")).first()["companyname"])
    rows = report_queries.customer_order_history(spark, odd_dir, who=name).collect()
    assert all(r["lines"] >= 1 for r in rows)
