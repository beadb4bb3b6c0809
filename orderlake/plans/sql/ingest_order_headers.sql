-- Accepted latest order versions of the typed orders table.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT orderid, customerid, employeeid, orderdate, requireddate, shippeddate, shipvia,
       CAST(freight AS DECIMAL(12,2)) AS freight, extracted_at
FROM latest
WHERE (customerid IS NULL OR customerid IN (SELECT rtrim(customerid) FROM customers WHERE customerid IS NOT NULL))
  AND (employeeid IS NULL OR employeeid IN (SELECT employeeid FROM employees WHERE employeeid IS NOT NULL))
  AND (shipvia IS NULL OR shipvia BETWEEN -32768 AND 32767)
