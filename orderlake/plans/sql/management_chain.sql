-- Top of each employee's reporting chain and the levels in between.
WITH RECURSIVE e AS (
    SELECT employeeid, reportsto FROM employees
), tops AS (
    SELECT employeeid FROM e
    WHERE reportsto IS NULL OR reportsto NOT IN (SELECT employeeid FROM e WHERE employeeid IS NOT NULL)
), walk(employeeid, root_id, depth) AS (
    SELECT employeeid, employeeid, 0 FROM tops
    UNION ALL
    SELECT c.employeeid, w.root_id, w.depth + 1
    FROM e c JOIN walk w ON c.reportsto = w.employeeid
    WHERE c.employeeid NOT IN (SELECT employeeid FROM tops)
)
SELECT e.employeeid, w.root_id, w.depth FROM e LEFT JOIN walk w ON w.employeeid = e.employeeid
