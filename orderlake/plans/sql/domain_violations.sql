-- Raw values that do not fit their declared type.
SELECT DISTINCT * FROM (
SELECT 'customers' AS table_name, 'companyname' AS column_name, customerid AS key_value, companyname AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(companyname)) > 40
UNION ALL
SELECT 'customers' AS table_name, 'contactname' AS column_name, customerid AS key_value, contactname AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(contactname)) > 30
UNION ALL
SELECT 'customers' AS table_name, 'contacttitle' AS column_name, customerid AS key_value, contacttitle AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(contacttitle)) > 30
UNION ALL
SELECT 'customers' AS table_name, 'address' AS column_name, customerid AS key_value, address AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(address)) > 60
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, customerid AS key_value, city AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(city)) > 30
UNION ALL
SELECT 'customers' AS table_name, 'region' AS column_name, customerid AS key_value, region AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(region)) > 30
UNION ALL
SELECT 'customers' AS table_name, 'postalcode' AS column_name, customerid AS key_value, postalcode AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(postalcode)) > 10
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, customerid AS key_value, country AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(country)) > 30
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, customerid AS key_value, phone AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(phone)) > 24
UNION ALL
SELECT 'customers' AS table_name, 'fax' AS column_name, customerid AS key_value, fax AS value, 'too_long' AS rule FROM customers WHERE length(rtrim(fax)) > 24
UNION ALL
SELECT 'employees' AS table_name, 'lastname' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, lastname AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(lastname)) > 20
UNION ALL
SELECT 'employees' AS table_name, 'firstname' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, firstname AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(firstname)) > 10
UNION ALL
SELECT 'employees' AS table_name, 'title' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, title AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(title)) > 30
UNION ALL
SELECT 'employees' AS table_name, 'titleofcourtesy' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, titleofcourtesy AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(titleofcourtesy)) > 25
UNION ALL
SELECT 'employees' AS table_name, 'address' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, address AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(address)) > 60
UNION ALL
SELECT 'employees' AS table_name, 'city' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, city AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(city)) > 15
UNION ALL
SELECT 'employees' AS table_name, 'region' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, region AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(region)) > 15
UNION ALL
SELECT 'employees' AS table_name, 'postalcode' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, postalcode AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(postalcode)) > 10
UNION ALL
SELECT 'employees' AS table_name, 'country' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, country AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(country)) > 15
UNION ALL
SELECT 'employees' AS table_name, 'homephone' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, homephone AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(homephone)) > 24
UNION ALL
SELECT 'employees' AS table_name, 'extension' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, extension AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(extension)) > 4
UNION ALL
SELECT 'employees' AS table_name, 'photopath' AS column_name, CAST(employeeid AS VARCHAR) AS key_value, photopath AS value, 'too_long' AS rule FROM employees WHERE length(rtrim(photopath)) > 255
UNION ALL
SELECT 'products' AS table_name, 'productname' AS column_name, CAST(productid AS VARCHAR) AS key_value, productname AS value, 'too_long' AS rule FROM products WHERE length(rtrim(productname)) > 40
UNION ALL
SELECT 'products' AS table_name, 'quantityperunit' AS column_name, CAST(productid AS VARCHAR) AS key_value, quantityperunit AS value, 'too_long' AS rule FROM products WHERE length(rtrim(quantityperunit)) > 20
UNION ALL
SELECT 'products', 'unitsinstock', CAST(productid AS VARCHAR), CAST(unitsinstock AS VARCHAR), 'out_of_range' FROM products WHERE unitsinstock NOT BETWEEN -32768 AND 32767
UNION ALL
SELECT 'products', 'unitsonorder', CAST(productid AS VARCHAR), CAST(unitsonorder AS VARCHAR), 'out_of_range' FROM products WHERE unitsonorder NOT BETWEEN -32768 AND 32767
UNION ALL
SELECT 'products', 'reorderlevel', CAST(productid AS VARCHAR), CAST(reorderlevel AS VARCHAR), 'out_of_range' FROM products WHERE reorderlevel NOT BETWEEN -32768 AND 32767
UNION ALL
SELECT 'order_headers', 'shipvia', CAST(orderid AS VARCHAR), CAST(shipvia AS VARCHAR), 'out_of_range' FROM order_headers WHERE shipvia NOT BETWEEN -32768 AND 32767
UNION ALL
SELECT 'order_details', 'quantity', CAST(orderid AS VARCHAR) || ',' || CAST(productid AS VARCHAR), CAST(quantity AS VARCHAR), 'out_of_range' FROM order_details WHERE quantity NOT BETWEEN -32768 AND 32767
UNION ALL
SELECT 'employees', 'birthdate', CAST(employeeid AS VARCHAR), birthdate, 'bad_date' FROM employees WHERE birthdate IS NOT NULL AND NOT (birthdate IS NULL OR (regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND try_strptime(birthdate, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL))
UNION ALL
SELECT 'employees', 'hiredate', CAST(employeeid AS VARCHAR), hiredate, 'bad_date' FROM employees WHERE hiredate IS NOT NULL AND NOT (hiredate IS NULL OR (regexp_full_match(hiredate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND try_strptime(hiredate, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL))
UNION ALL
SELECT 'employees', 'photo', CAST(employeeid AS VARCHAR), photo, 'bad_hex' FROM employees WHERE photo IS NOT NULL AND NOT regexp_full_match(photo, '0x([0-9A-Fa-f]{2})*')
)
