"""Declared rules of the retail order model.

The model has five base tables (customers, employees, products, orders and
order lines) plus three feeds (sale requests, stock resets and customer
changes).  Raw tables arrive as exported, with text where the model wants
typed values; the typed tables are what the loading jobs produce.  Every rule
a loading or checking job enforces is stated here once, as data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Range of the model's 16-bit integer columns (quantities, stock levels, shipper).
SMALLINT_MIN = -32768
SMALLINT_MAX = 32767

# Money is kept as a decimal so sums do not depend on partitioning.
MONEY = T.DecimalType(12, 2)

# Format of the date-time text in the staff file, as a Spark datetime pattern.
EXPORT_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
EXPORT_DATETIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"

# Order date given to every order recorded by the sale jobs.
SALE_ORDER_DATE = "2020-11-09"

# Raw tables, as the loading jobs receive them.
RAW_SCHEMAS: dict[str, str] = {
    "customers": (
        "customerid STRING, companyname STRING, contactname STRING, contacttitle STRING, "
        "address STRING, city STRING, region STRING, postalcode STRING, country STRING, "
        "phone STRING, fax STRING"
    ),
    "employees": (
        "employeeid BIGINT, lastname STRING, firstname STRING, title STRING, "
        "titleofcourtesy STRING, birthdate STRING, hiredate STRING, address STRING, "
        "city STRING, region STRING, postalcode STRING, country STRING, homephone STRING, "
        "extension STRING, photo STRING, notes STRING, reportsto BIGINT, photopath STRING"
    ),
    "products": (
        "productid BIGINT, productname STRING, supplierid BIGINT, categoryid BIGINT, "
        "quantityperunit STRING, unitprice DOUBLE, unitsinstock INT, unitsonorder INT, "
        "reorderlevel INT, discontinued INT"
    ),
    "order_headers": (
        "orderid BIGINT, customerid STRING, employeeid BIGINT, orderdate DATE, "
        "requireddate DATE, shippeddate DATE, shipvia INT, freight DOUBLE, "
        "extracted_at TIMESTAMP"
    ),
    "order_details": (
        "orderid BIGINT, productid BIGINT, unitprice DOUBLE, quantity INT, discount DOUBLE"
    ),
    "sale_requests": (
        "seq BIGINT, who STRING, what STRING, price DOUBLE, quantity INT, e_id BIGINT, "
        "received_at TIMESTAMP"
    ),
    "restocks": (
        "restock_id BIGINT, after_seq BIGINT, productname STRING, unitsinstock INT, "
        "set_at TIMESTAMP"
    ),
    "customer_changes": (
        "change_id BIGINT, op STRING, customerid STRING, companyname STRING, "
        "contactname STRING, contacttitle STRING, address STRING, city STRING, "
        "region STRING, postalcode STRING, country STRING, phone STRING, fax STRING, "
        "changed_at TIMESTAMP"
    ),
}

# Typed tables, as the loading jobs write them.
TYPED_SCHEMAS: dict[str, str] = {
    "customers": RAW_SCHEMAS["customers"],
    "employees": (
        "employeeid BIGINT, lastname STRING, firstname STRING, title STRING, "
        "titleofcourtesy STRING, birthdate DATE, hiredate DATE, address STRING, "
        "city STRING, region STRING, postalcode STRING, country STRING, homephone STRING, "
        "extension STRING, photo BINARY, notes STRING, reportsto BIGINT, photopath STRING"
    ),
    "products": (
        "productid BIGINT, productname STRING, supplierid BIGINT, categoryid BIGINT, "
        "quantityperunit STRING, unitprice DECIMAL(12,2), unitsinstock INT, "
        "unitsonorder INT, reorderlevel INT, discontinued INT"
    ),
    "orders": (
        "orderid BIGINT, customerid STRING, employeeid BIGINT, orderdate DATE, "
        "requireddate DATE, shippeddate DATE, shipvia INT, freight DECIMAL(12,2), "
        "extracted_at TIMESTAMP"
    ),
    "order_details": (
        "orderid BIGINT, productid BIGINT, unitprice DECIMAL(12,2), quantity INT, "
        "discount DECIMAL(12,2)"
    ),
}

# Declared maximum text lengths, in characters with trailing blanks ignored.
TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {
        "companyname": 40, "contactname": 30, "contacttitle": 30, "address": 60,
        "city": 30, "region": 30, "postalcode": 10, "country": 30, "phone": 24, "fax": 24,
    },
    "employees": {
        "lastname": 20, "firstname": 10, "title": 30, "titleofcourtesy": 25,
        "address": 60, "city": 15, "region": 15, "postalcode": 10, "country": 15,
        "homephone": 24, "extension": 4, "photopath": 255,
    },
    "products": {"productname": 40, "quantityperunit": 20},
}

# Integer columns declared as 16-bit in the model.
SMALLINT_COLUMNS: dict[str, list[str]] = {
    "products": ["unitsinstock", "unitsonorder", "reorderlevel"],
    "order_headers": ["shipvia"],
    "order_details": ["quantity"],
}

# Columns the model declares NOT NULL.
NOT_NULL: dict[str, list[str]] = {
    "customers": ["customerid", "companyname"],
    "employees": ["employeeid", "lastname", "firstname"],
    "products": ["productid", "productname", "discontinued"],
    "order_headers": ["orderid"],
    "order_details": ["orderid", "productid", "unitprice", "quantity", "discount"],
}

# Primary keys of the raw tables (order lines have a composite key).
PRIMARY_KEYS: dict[str, list[str]] = {
    "customers": ["customerid"],
    "employees": ["employeeid"],
    "products": ["productid"],
    "order_headers": ["orderid"],
    "order_details": ["orderid", "productid"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customerid", "customers", "customerid"),
    ("order_headers", "employeeid", "employees", "employeeid"),
    ("order_details", "orderid", "order_headers", "orderid"),
    ("order_details", "productid", "products", "productid"),
]

# Columns of the star schema's customer dimension.
CUSTOMER_DIM_COLUMNS = ["customerid", "companyname", "region", "city"]

# Key columns whose declared type is blank-padded text: trailing blanks do not count.
BLANK_PADDED_KEYS = {"customerid"}


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names
