-- Product pairs bought together in at least 20 orders.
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
), b AS (
    SELECT DISTINCT orderid, productid FROM fact
), items AS (
    SELECT productid, count(*) AS n FROM b GROUP BY productid
), pairs AS (
    SELECT x.productid AS product_a, y.productid AS product_b, count(*) AS orders
    FROM b x JOIN b y ON x.orderid = y.orderid AND x.productid < y.productid
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.product_a, p.product_b, p.orders,
       p.orders / (SELECT count(DISTINCT orderid) FROM b) AS support,
       p.orders / ia.n AS confidence_ab, p.orders / ib.n AS confidence_ba
FROM pairs p JOIN items ia ON ia.productid = p.product_a JOIN items ib ON ib.productid = p.product_b
