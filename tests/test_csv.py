"""CSV ingest: text kept as text, headers lower-cased, columns matched by name."""

import os

import pytest

from orderlake.model import RAW_SCHEMAS, column_names
from orderlake.operators.ingest import ingest_customers
from orderlake.sources import catalog, csv
from orderlake.sources.catalog import BatchRefused

# Invented for the test: camelCase headers, text NULL, a leading-zero postal code, an accent, a
# quoted field with a comma, doubled quotes and a line break, a key with a trailing blank, a missing
# value and no line break at the end.
CUSTOMERS_CSV = (
    "CustomerID,CompanyName,ContactName,ContactTitle,Address,City,Region,PostalCode,Country,Phone,Fax\n"
    "QUILL,Quill & Vane,Ines Park,Buyer,Mill Lane 4,Tarn,NULL,88120,Norland,12-34,NULL\n"
    'ZEPHR ,"The ""Zephyr"" Shop",Bo Lind,Owner,"Pier 9,\nshed 2",Bréval,NULL,00731,Sudland,56-78,NA\n'
    "D'ORO,D'Oro Mills,Ada D'Oro,Owner,Hill 1,Cray,,K7,Westland,90,"
)


def _write(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_reads_text_exactly(spark, scratch):
    cols = column_names(RAW_SCHEMAS["customers"])
    df = csv.read_csv_text(spark, _write(scratch, "customers.csv", CUSTOMERS_CSV), cols)
    assert df.columns == cols
    rows = {r["customerid"]: r for r in df.collect()}
    assert rows["QUILL"]["region"] == "NULL"
    assert rows["ZEPHR "]["companyname"] == 'The "Zephyr" Shop'
    assert rows["ZEPHR "]["address"] == "Pier 9,\nshed 2"
    assert (rows["ZEPHR "]["postalcode"], rows["ZEPHR "]["city"], rows["ZEPHR "]["fax"]) == ("00731", "Bréval", None)
    assert (rows["D'ORO"]["companyname"], rows["D'ORO"]["region"]) == ("D'Oro Mills", None)
    typed = ingest_customers(df).accepted
    assert sorted(r["customerid"] for r in typed.collect()) == ["D'ORO", "QUILL", "ZEPHR"]


def test_lowercase_headers_refuses_collisions(spark):
    with pytest.raises(ValueError):
        csv.lowercase_headers(spark.createDataFrame([(1, 2)], "Id INT, iD INT"))


def test_bulk_load_converts_by_name_and_refuses_stored_keys(spark, scratch):
    short = _write(scratch, "short.csv", "Discontinued,ProductID,ProductName\n0,901,Blue Twine")
    catalog.create_namespace(spark, "csv_t", os.path.join(scratch, "csv_t.db"))
    catalog.create_typed_table(spark, "csv_t", "products")
    with pytest.raises(ValueError):
        csv.bulk_load(spark, short, "csv_t.products")
    full = _write(scratch, "full.csv",
                  "productID,productName,supplierID,categoryID,quantityPerUnit,unitPrice,"
                  "unitsInStock,unitsOnOrder,reorderLevel,discontinued\n"
                  "901,Blue Twine,7,2,1 roll,3.50,9,0,2,0\n902,Oak Peg,7,2,NA,NA,0,0,0,1")
    csv.bulk_load(spark, full, "csv_t.products")
    with pytest.raises(BatchRefused):
        csv.bulk_load(spark, full, "csv_t.products")
    stored = spark.table("csv_t.products").orderBy("productid").collect()
    assert [(r["productid"], r["unitprice"] and float(r["unitprice"]), r["quantityperunit"]) for r in stored] == \
        [(901, 3.5, "1 roll"), (902, None, None)]


def test_values_that_a_column_cannot_hold_refuse_the_file(spark, scratch):
    # Invented for the test: a price with a unit.
    path = _write(scratch, "lines.csv", "orderID,productID,unitPrice,quantity,discount\n1,1,2.5,3,0\n1,2,2.5 EUR,3,0")
    catalog.create_namespace(spark, "csv_u", os.path.join(scratch, "csv_u.db"))
    catalog.create_typed_table(spark, "csv_u", "order_details")
    with pytest.raises(BatchRefused) as refused:
        csv.bulk_load(spark, path, "csv_u.order_details")
    assert [tuple(v) for r in refused.value.violations.collect() for v in r["unreadable"]] == [("unitprice", "2.5 EUR")]
    assert spark.table("csv_u.order_details").count() == 0


def test_model_files_load_once_and_without_unreadable_rows(spark, scratch):
    # Invented for the test: a price, a date, a number and a quantity that can't be read.
    files = {
        "customers": CUSTOMERS_CSV,
        "employees": "EmployeeID,LastName,FirstName,Title,TitleOfCourtesy,BirthDate,HireDate,Address,City,Region,"
                     "PostalCode,Country,HomePhone,Extension,Photo,Notes,ReportsTo,PhotoPath\n"
                     + "".join(f"{key},Moss,Ada,NA,NA,{born},NA" + ",NA" * 11 + "\n" for key, born in
                               ((1, "1980-02-29 00:00:00.000"), (2, "1981-02-29 00:00:00.000"), ("x3", "NA"))),
        "products": "ProductID,ProductName,SupplierID,CategoryID,QuantityPerUnit,UnitPrice,UnitsInStock,UnitsOnOrder,"
                    "ReorderLevel,Discontinued\n7,Oak Peg,1,1,NA,2.5,1,0,0,0\n8,Rope,1,1,NA,NaN,1,0,0,0\n9,Tar,1,1,NA,NA,99999,0,0,0",
        "order_headers": "OrderID,CustomerID,EmployeeID,OrderDate,RequiredDate,ShippedDate,ShipVia,Freight,Extracted_At\n"
                         "70,QUILL,1,2020-01-31,NA,NA,1,3.25,2020-02-01T00:00:00Z\n71,QUILL,2,2020-01-31,NA,NA,1,1,2020-02-01T00:00:00Z",
        "order_details": "OrderID,ProductID,UnitPrice,Quantity,Discount\n70,7,2.5,4,0\n70,7,2.5,4,0\n70,8,1,1,0\n71,7,1,4 pcs,0",
    }
    for name, text in files.items():
        _write(scratch, name, text)
    catalog.create_namespace(spark, "csv_m", os.path.join(scratch, "csv_m.db"))
    for _ in range(2):
        report = csv.load_model_files(spark, scratch, "csv_m")
        assert {tuple(r) for r in report.collect()} == {
            ("customers", 3, 0, 3), ("employees", 3, 2, 1), ("products", 3, 1, 1), ("orders", 2, 0, 1), ("order_details", 4, 1, 1)}
    assert {r["rule"] for r in spark.table("csv_m.products_quarantine").collect()} == {"out_of_range:unitsinstock", "key_exists"}
    bad = spark.table("csv_m.employees_unreadable").collect()
    assert {tuple(v) for r in bad for v in r["unreadable"]} == {("birthdate", "1981-02-29 00:00:00.000"), ("employeeid", "x3")}


def test_photos_are_decoded(spark):
    row = csv.coerce_to_schema(spark.createDataFrame([("0x15AF",)], "photo string"),
                               spark.createDataFrame([], "photo binary").schema).first()
    assert bytes(row["photo"]) == b"\x15\xaf"
