-- Requests recorded in order, refusing sales that would oversell.
WITH RECURSIVE cl AS (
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
), ev0 AS (
    SELECT productid, seq AS pos, 0 AS kind, seq AS eid, quantity, status = 'valid' AS valid, CAST(NULL AS INTEGER) AS level
    FROM v WHERE productid IS NOT NULL
), ev AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY pos, kind, eid) AS rn FROM ev0
), walk AS (
    SELECT p.productid, CAST(0 AS BIGINT) AS rn, CAST(p.unitsinstock AS BIGINT) AS stock,
           CAST(NULL AS VARCHAR) AS decision, CAST(NULL AS BIGINT) AS eid, -1 AS kind
    FROM products p WHERE p.productid IN (SELECT productid FROM ev)
    UNION ALL
    SELECT w.productid, e.rn,
           CASE WHEN e.kind = 1 THEN e.level
                WHEN e.valid AND (w.stock IS NULL OR w.stock - e.quantity >= 0) THEN w.stock - e.quantity
                ELSE w.stock END,
           CASE WHEN e.kind = 0 AND e.valid THEN
                CASE WHEN w.stock IS NULL OR w.stock - e.quantity >= 0 THEN 'accepted' ELSE 'insufficient_stock' END END,
           e.eid, e.kind
    FROM walk w JOIN ev e ON e.productid = w.productid AND e.rn = w.rn + 1
), decided AS (
    SELECT v.seq, v.customerid, v.productid, v.quantity,
           CASE WHEN v.status = 'valid' THEN wk.decision ELSE v.status END AS status,
           wk.stock AS stock_after
    FROM v LEFT JOIN (SELECT * FROM walk WHERE kind = 0) wk ON wk.eid = v.seq
), guarded AS (
    SELECT seq, customerid, productid, status, quantity,
           CASE WHEN status = 'accepted' THEN (SELECT n FROM base)
                + count(*) FILTER (WHERE status = 'accepted') OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) END AS orderid,
           stock_after
    FROM decided
)
SELECT seq, customerid, productid, status, orderid, stock_after FROM guarded
