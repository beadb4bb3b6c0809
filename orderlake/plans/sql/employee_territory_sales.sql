-- Orders, lines and line value per employee and customer country.
WITH latest AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
), lines AS (
    SELECT DISTINCT * FROM order_details
), fact AS (
    SELECT l.orderid, l.productid,
           CAST(l.unitprice AS DECIMAL(12,2)) AS unitprice, l.quantity,
           CAST(l.discount AS DECIMAL(12,2)) AS discount,
           rtrim(o.customerid) AS customerid, o.orderdate, o.employeeid
    FROM lines l JOIN latest o ON o.orderid = l.orderid
), crows AS (SELECT DISTINCT rtrim(customerid) AS customerid, companyname, contactname, contacttitle, address, city, region, postalcode, country, phone, fax FROM customers),
ok AS (SELECT * FROM crows WHERE customerid IS NOT NULL AND companyname IS NOT NULL AND coalesce(length(rtrim(companyname)), 0) <= 40 AND coalesce(length(rtrim(contactname)), 0) <= 30 AND coalesce(length(rtrim(contacttitle)), 0) <= 30 AND coalesce(length(rtrim(address)), 0) <= 60 AND coalesce(length(rtrim(city)), 0) <= 30 AND coalesce(length(rtrim(region)), 0) <= 30 AND coalesce(length(rtrim(postalcode)), 0) <= 10 AND coalesce(length(rtrim(country)), 0) <= 30 AND coalesce(length(rtrim(phone)), 0) <= 24 AND coalesce(length(rtrim(fax)), 0) <= 24),
typed AS (SELECT * FROM ok WHERE customerid IN (SELECT customerid FROM ok GROUP BY customerid HAVING count(*) = 1))
SELECT f.employeeid, c.country, count(DISTINCT f.orderid) AS orders, count(*) AS lines,
       coalesce(sum(f.unitprice * f.quantity), 0) AS value
FROM fact f JOIN typed c ON c.customerid = f.customerid
GROUP BY f.employeeid, c.country
