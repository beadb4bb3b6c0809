-- Order lines per month of the year, client and product name.
WITH latest AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
), lines AS (
    SELECT DISTINCT * FROM order_details
), fact AS (
    SELECT l.orderid, l.productid,
           CAST(l.unitprice AS DECIMAL(12,2)) AS unitprice, l.quantity,
           CAST(l.discount AS DECIMAL(12,2)) AS discount,
           rtrim(o.customerid) AS customerid, o.orderdate
    FROM lines l JOIN latest o ON o.orderid = l.orderid
)
SELECT month(f.orderdate) AS month, f.customerid AS client, p.productname AS product, count(*) AS howmany
FROM fact f JOIN products p ON p.productid = f.productid GROUP BY ALL
