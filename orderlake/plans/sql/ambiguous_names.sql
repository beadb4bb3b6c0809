-- Names that resolve to several keys.
SELECT 'customer' AS kind, companyname AS name, count(DISTINCT rtrim(customerid)) AS keys, min(rtrim(customerid)) AS chosen_key
FROM customers WHERE companyname IS NOT NULL AND customerid IS NOT NULL GROUP BY companyname HAVING count(DISTINCT rtrim(customerid)) >= 2
UNION ALL
SELECT 'product', productname, count(DISTINCT productid), CAST(min(productid) AS VARCHAR)
FROM products WHERE discontinued = 0 AND productname IS NOT NULL GROUP BY productname HAVING count(DISTINCT productid) >= 2
