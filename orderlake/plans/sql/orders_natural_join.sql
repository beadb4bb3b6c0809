-- Orders joined to employees on their shared column names.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT o.*, e.* EXCLUDE (employeeid)
FROM latest o JOIN employees e ON e.employeeid = o.employeeid
