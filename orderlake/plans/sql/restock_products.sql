-- The catalog's stock after applying every reset by name.
WITH last AS (
    SELECT productname, arg_max_null(unitsinstock, (after_seq, restock_id)) AS level, count(*) AS restocks
    FROM restocks GROUP BY productname
)
SELECT p.productid, CASE WHEN l.restocks IS NOT NULL THEN l.level ELSE p.unitsinstock END AS unitsinstock,
       coalesce(l.restocks, 0) AS restocks
FROM products p LEFT JOIN last l ON l.productname = p.productname
