-- Lines per product and year against the previous year.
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
), yearly AS (
    SELECT productid, year(orderdate) AS year, count(*) AS lines FROM fact WHERE orderdate IS NOT NULL GROUP BY ALL
)
SELECT y.productid, y.year, y.lines, coalesce(p.lines, 0) AS prev_lines,
       CASE WHEN coalesce(p.lines, 0) <> 0 THEN (y.lines - p.lines) / p.lines END AS growth
FROM yearly y LEFT JOIN yearly p ON p.productid = y.productid AND p.year = y.year - 1
