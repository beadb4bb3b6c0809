-- Days from order to shipment per shipper.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT shipvia, count(*) AS shipped, avg(shippeddate - orderdate) AS avg_days, max(shippeddate - orderdate) AS max_days
FROM latest WHERE orderdate IS NOT NULL AND shippeddate IS NOT NULL GROUP BY shipvia
