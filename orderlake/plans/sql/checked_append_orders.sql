-- Violations refusing the order header batch.
SELECT orderid, 'repeated_key' AS rule, count(*) AS rows FROM order_headers GROUP BY orderid HAVING count(*) > 1
UNION ALL
SELECT orderid, 'unknown_customer', count(*) FROM order_headers
WHERE customerid IS NOT NULL AND rtrim(customerid) NOT IN (SELECT rtrim(customerid) FROM customers WHERE customerid IS NOT NULL)
GROUP BY orderid
UNION ALL
SELECT orderid, 'unknown_employee', count(*) FROM order_headers
WHERE employeeid IS NOT NULL AND employeeid NOT IN (SELECT employeeid FROM employees WHERE employeeid IS NOT NULL)
GROUP BY orderid
