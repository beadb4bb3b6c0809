-- Key, order date, shipper and freight of each order's latest version.
SELECT orderid, orderdate, CAST(shipvia AS BIGINT) AS shipvia, CAST(freight AS DECIMAL(12,2)) AS freight
FROM order_headers
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
