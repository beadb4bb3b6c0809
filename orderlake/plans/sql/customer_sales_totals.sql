-- Orders, lines, units, value and order dates per customer.
WITH latest AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
), lines AS (
    SELECT DISTINCT * FROM order_details
), fact AS (
    SELECT l.orderid, l.productid,
           CAST(l.unitprice AS DECIMAL(12,2)) AS unitprice, l.quantity,
           CAST(l.discount AS DECIMAL(12,2)) AS discount,
           rtrim(o.customerid) AS customerid, o.orderdate, o.employeeid
    FROM lines l JOIN latest o ON o.orderid = l.orderid
)
SELECT customerid, count(DISTINCT orderid) AS orders, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       coalesce(sum(unitprice * quantity), 0) AS value, min(orderdate) AS first_order, max(orderdate) AS last_order
FROM fact GROUP BY customerid
