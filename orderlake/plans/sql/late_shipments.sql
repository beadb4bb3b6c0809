-- Shipped and late orders per shipper and year.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT shipvia, year(orderdate) AS year, count(*) AS shipped,
       count(*) FILTER (WHERE shippeddate > requireddate) AS late,
       count(*) FILTER (WHERE shippeddate > requireddate) / count(*) AS late_share
FROM latest WHERE shippeddate IS NOT NULL AND requireddate IS NOT NULL AND orderdate IS NOT NULL
GROUP BY ALL
