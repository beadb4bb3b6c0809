-- The activity cube rolled up to lines per year and product.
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
), cube AS (
    SELECT year(orderdate) AS year, month(orderdate) AS month, customerid AS client,
           productid AS product, count(*) AS howmany
    FROM fact GROUP BY ALL
)
SELECT year, product, sum(howmany) AS sum FROM cube GROUP BY year, product
