-- Monthly line value with a year-to-date running total.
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
), monthly AS (
    SELECT year(orderdate) AS year, month(orderdate) AS month, coalesce(sum(unitprice * quantity), 0) AS value
    FROM fact WHERE orderdate IS NOT NULL GROUP BY ALL
)
SELECT year, month, value, sum(value) OVER (PARTITION BY year ORDER BY month) AS year_to_date FROM monthly
