-- Customer dimension over the typed customers.
WITH crows AS (SELECT DISTINCT rtrim(customerid) AS customerid, companyname, contactname, contacttitle, address, city, region, postalcode, country, phone, fax FROM customers),
cok AS (SELECT * FROM crows WHERE customerid IS NOT NULL AND companyname IS NOT NULL AND coalesce(length(rtrim(companyname)), 0) <= 40 AND coalesce(length(rtrim(contactname)), 0) <= 30 AND coalesce(length(rtrim(contacttitle)), 0) <= 30 AND coalesce(length(rtrim(address)), 0) <= 60 AND coalesce(length(rtrim(city)), 0) <= 30 AND coalesce(length(rtrim(region)), 0) <= 30 AND coalesce(length(rtrim(postalcode)), 0) <= 10 AND coalesce(length(rtrim(country)), 0) <= 30 AND coalesce(length(rtrim(phone)), 0) <= 24 AND coalesce(length(rtrim(fax)), 0) <= 24),
typed AS (SELECT * FROM cok WHERE customerid IN (SELECT customerid FROM cok GROUP BY customerid HAVING count(*) = 1))
SELECT customerid, companyname, region, city FROM typed
