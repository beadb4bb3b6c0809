-- Orders per employee first name, largest first.
WITH latest AS (
    SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
)
SELECT e.firstname, count(o.orderid) AS sales
FROM latest o JOIN employees e ON e.employeeid = o.employeeid
GROUP BY e.firstname ORDER BY sales DESC, firstname ASC
