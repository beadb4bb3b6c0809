-- Distinct year-month, price band, price and quantity with one line's value.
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
SELECT DISTINCT
    CAST(year(orderdate) AS VARCHAR) || CAST(month(orderdate) AS VARCHAR) AS month,
    CASE WHEN unitprice < 5 THEN 'low' WHEN unitprice >= 30 THEN 'high' ELSE 'medium' END AS pricerange,
    unitprice AS price, quantity, unitprice * quantity AS total
FROM fact
