-- The three customers with the most lines in every month.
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
), counted AS (
    SELECT year(orderdate) AS year, month(orderdate) AS month, customerid, count(*) AS lines
    FROM fact WHERE orderdate IS NOT NULL AND customerid IS NOT NULL GROUP BY ALL
)
SELECT year, month, rank, customerid, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY lines DESC, customerid ASC) AS rank FROM counted
) WHERE rank <= 3
