-- Accepted rows of the typed products table.
WITH rows AS (SELECT DISTINCT * FROM products),
ok AS (SELECT * FROM rows WHERE productid IS NOT NULL AND productname IS NOT NULL AND discontinued IN (0, 1) AND coalesce(length(rtrim(productname)), 0) <= 40 AND coalesce(length(rtrim(quantityperunit)), 0) <= 20 AND (unitsinstock IS NULL OR unitsinstock BETWEEN -32768 AND 32767) AND (unitsonorder IS NULL OR unitsonorder BETWEEN -32768 AND 32767) AND (reorderlevel IS NULL OR reorderlevel BETWEEN -32768 AND 32767))
SELECT productid, productname, supplierid, categoryid, quantityperunit, CAST(unitprice AS DECIMAL(12,2)) AS unitprice, unitsinstock, unitsonorder, reorderlevel, discontinued FROM ok WHERE productid IN (SELECT productid FROM ok GROUP BY productid HAVING count(*) = 1)
