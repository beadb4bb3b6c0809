-- Orders and freight per shipper and month.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT shipvia, year(orderdate) AS year, month(orderdate) AS month, count(*) AS orders,
       coalesce(sum(CAST(freight AS DECIMAL(12,2))), 0) AS freight
FROM latest GROUP BY ALL
