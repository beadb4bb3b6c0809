-- Orders of each employee and of everyone reporting to them.
WITH RECURSIVE e AS (
    SELECT employeeid, reportsto FROM employees
), tops AS (
    SELECT employeeid FROM e
    WHERE reportsto IS NULL OR reportsto NOT IN (SELECT employeeid FROM e WHERE employeeid IS NOT NULL)
), walk(employeeid) AS (
    SELECT employeeid FROM tops
    UNION ALL
    SELECT c.employeeid FROM e c JOIN walk w ON c.reportsto = w.employeeid
    WHERE c.employeeid NOT IN (SELECT employeeid FROM tops)
), closure(member, manager) AS (
    SELECT employeeid, employeeid FROM walk
    UNION ALL
    SELECT c.member, e.reportsto FROM closure c JOIN e ON e.employeeid = c.manager
    WHERE e.employeeid NOT IN (SELECT employeeid FROM tops)
), latest AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
), own AS (
    SELECT employeeid, count(*) AS own_orders FROM latest WHERE employeeid IS NOT NULL GROUP BY employeeid
), team AS (
    SELECT c.manager AS employeeid, count(*) AS team_size, coalesce(sum(o.own_orders), 0) AS team_orders
    FROM closure c LEFT JOIN own o ON o.employeeid = c.member GROUP BY c.manager
)
SELECT x.employeeid, coalesce(t.team_size, 1) AS team_size, coalesce(o.own_orders, 0) AS own_orders,
       coalesce(t.team_orders, o.own_orders, 0) AS team_orders
FROM employees x LEFT JOIN own o ON o.employeeid = x.employeeid LEFT JOIN team t ON t.employeeid = x.employeeid
