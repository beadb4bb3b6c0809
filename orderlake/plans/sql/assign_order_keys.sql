-- Gap-free new order keys for the valid requests, in seq order.
WITH cl AS (
    SELECT companyname AS who, min(rtrim(customerid)) AS customerid
    FROM customers WHERE companyname IS NOT NULL GROUP BY 1
), pl AS (
    SELECT productname AS what, min(productid) AS productid
    FROM products WHERE discontinued = 0 AND productname IS NOT NULL GROUP BY 1
), v AS (
    SELECT r.seq, r.quantity, r.price, r.e_id, cl.customerid, pl.productid,
           CASE WHEN cl.customerid IS NULL THEN 'unknown_customer'
                WHEN pl.productid IS NULL THEN 'unknown_product'
                WHEN r.e_id IS NOT NULL AND r.e_id NOT IN (SELECT employeeid FROM employees WHERE employeeid IS NOT NULL)
                     THEN 'unknown_employee'
                WHEN r.price IS NULL OR r.quantity IS NULL THEN 'invalid_line'
                ELSE 'valid' END AS status
    FROM sale_requests r LEFT JOIN cl ON cl.who = r.who LEFT JOIN pl ON pl.what = r.what
), base AS (
    SELECT coalesce(max(orderid), 0) AS n FROM order_headers
)
SELECT seq, (SELECT n FROM base) + row_number() OVER (ORDER BY seq) AS orderid FROM v WHERE status = 'valid'
