-- Employees whose region is the literal text NULL.
SELECT employeeid, lastname, firstname, region FROM employees WHERE region = 'NULL'
