-- Current orders with no order line.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT orderid, customerid, orderdate FROM latest
WHERE orderid NOT IN (SELECT orderid FROM order_details WHERE orderid IS NOT NULL)
