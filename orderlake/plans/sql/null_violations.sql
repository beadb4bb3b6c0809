-- Null count of every declared not-null column.
SELECT 'customers' AS table_name, 'customerid' AS column_name, count(*) FILTER (WHERE customerid IS NULL) AS null_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'companyname' AS column_name, count(*) FILTER (WHERE companyname IS NULL) AS null_rows FROM customers
UNION ALL
SELECT 'employees' AS table_name, 'employeeid' AS column_name, count(*) FILTER (WHERE employeeid IS NULL) AS null_rows FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'lastname' AS column_name, count(*) FILTER (WHERE lastname IS NULL) AS null_rows FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'firstname' AS column_name, count(*) FILTER (WHERE firstname IS NULL) AS null_rows FROM employees
UNION ALL
SELECT 'products' AS table_name, 'productid' AS column_name, count(*) FILTER (WHERE productid IS NULL) AS null_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'productname' AS column_name, count(*) FILTER (WHERE productname IS NULL) AS null_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'discontinued' AS column_name, count(*) FILTER (WHERE discontinued IS NULL) AS null_rows FROM products
UNION ALL
SELECT 'order_headers' AS table_name, 'orderid' AS column_name, count(*) FILTER (WHERE orderid IS NULL) AS null_rows FROM order_headers
UNION ALL
SELECT 'order_details' AS table_name, 'orderid' AS column_name, count(*) FILTER (WHERE orderid IS NULL) AS null_rows FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'productid' AS column_name, count(*) FILTER (WHERE productid IS NULL) AS null_rows FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'unitprice' AS column_name, count(*) FILTER (WHERE unitprice IS NULL) AS null_rows FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_rows FROM order_details
