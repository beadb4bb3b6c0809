-- Foreign key values with no parent row.
SELECT 'order_headers' AS table_name, 'customerid' AS column_name, rtrim(customerid) AS key_value, count(*) AS rows
FROM order_headers WHERE customerid IS NOT NULL
  AND rtrim(customerid) NOT IN (SELECT rtrim(customerid) FROM customers WHERE customerid IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_headers', 'employeeid', CAST(employeeid AS VARCHAR), count(*) FROM order_headers
WHERE employeeid IS NOT NULL AND employeeid NOT IN (SELECT employeeid FROM employees WHERE employeeid IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_details', 'orderid', CAST(orderid AS VARCHAR), count(*) FROM order_details
WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM order_headers WHERE orderid IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_details', 'productid', CAST(productid AS VARCHAR), count(*) FROM order_details
WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL) GROUP BY 3
