-- Latest version of each order over all header exports.
SELECT * REPLACE (rtrim(customerid) AS customerid) FROM order_headers
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
