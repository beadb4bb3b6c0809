-- Products left with negative stock by unchecked processing.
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
), u AS (
    SELECT v.*, CASE WHEN status = 'valid' THEN 'accepted' ELSE status END AS status2 FROM v
), unchecked AS (
    SELECT u.seq, u.customerid, u.productid, u.status2 AS status, u.quantity,
           CASE WHEN u.status2 = 'accepted' THEN (SELECT n FROM base)
                + count(*) FILTER (WHERE u.status2 = 'accepted') OVER (ORDER BY u.seq ROWS UNBOUNDED PRECEDING) END AS orderid,
           CASE WHEN u.productid IS NOT NULL THEN p.unitsinstock
                - sum(CASE WHEN u.status2 = 'accepted' THEN u.quantity ELSE 0 END)
                  OVER (PARTITION BY u.productid ORDER BY u.seq ROWS UNBOUNDED PRECEDING) END AS stock_after
    FROM u LEFT JOIN products p ON p.productid = u.productid
), sold AS (
    SELECT productid, sum(quantity) AS sold FROM unchecked WHERE status = 'accepted' GROUP BY productid
), position AS (
    SELECT p.productid, p.productname, p.unitsinstock AS opening_stock, coalesce(s.sold, 0) AS sold,
           p.unitsinstock - coalesce(s.sold, 0) AS closing_stock
    FROM products p LEFT JOIN sold s ON s.productid = p.productid
)
SELECT * FROM position WHERE closing_stock < 0
