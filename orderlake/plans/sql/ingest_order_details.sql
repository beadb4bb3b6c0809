-- Accepted lines of the typed order_details table.
WITH rows AS (SELECT DISTINCT * FROM order_details),
ok AS (
    SELECT * FROM rows
    WHERE unitprice IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
      AND quantity BETWEEN -32768 AND 32767
      AND orderid IN (SELECT orderid FROM order_headers WHERE orderid IS NOT NULL)
      AND productid IN (SELECT productid FROM products WHERE productid IS NOT NULL)
)
SELECT orderid, productid, CAST(unitprice AS DECIMAL(12,2)) AS unitprice, quantity,
       CAST(discount AS DECIMAL(12,2)) AS discount
FROM ok
WHERE (orderid, productid) IN (SELECT (orderid, productid) FROM ok GROUP BY orderid, productid HAVING count(*) = 1)
