-- Order-line composite keys on more than one raw line.
SELECT orderid, productid, count(*) AS rows, count(DISTINCT order_details) AS distinct_rows
FROM order_details GROUP BY orderid, productid HAVING count(*) >= 2
