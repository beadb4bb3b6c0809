-- Primary key values held by more than one raw row.
SELECT 'customers' AS table_name, rtrim(customerid) AS key_value, count(*) AS rows, count(DISTINCT customers) AS distinct_rows
FROM customers WHERE customerid IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'employees', CAST(employeeid AS VARCHAR), count(*), count(DISTINCT employees) FROM employees WHERE employeeid IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'products', CAST(productid AS VARCHAR), count(*), count(DISTINCT products) FROM products WHERE productid IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'order_headers', CAST(orderid AS VARCHAR), count(*), count(DISTINCT order_headers) FROM order_headers WHERE orderid IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
