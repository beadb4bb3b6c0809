-- Fact key and dimension reference breaches of the star schema.
WITH latest AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1
), lines AS (
    SELECT DISTINCT * FROM order_details
), fact AS (
    SELECT l.orderid, l.productid,
           CAST(l.unitprice AS DECIMAL(12,2)) AS unitprice, l.quantity,
           CAST(l.discount AS DECIMAL(12,2)) AS discount,
           rtrim(o.customerid) AS customerid, o.orderdate
    FROM lines l JOIN latest o ON o.orderid = l.orderid
), crows AS (SELECT DISTINCT rtrim(customerid) AS customerid, companyname, contactname, contacttitle, address, city, region, postalcode, country, phone, fax FROM customers),
cok AS (SELECT * FROM crows WHERE customerid IS NOT NULL AND companyname IS NOT NULL AND coalesce(length(rtrim(companyname)), 0) <= 40 AND coalesce(length(rtrim(contactname)), 0) <= 30 AND coalesce(length(rtrim(contacttitle)), 0) <= 30 AND coalesce(length(rtrim(address)), 0) <= 60 AND coalesce(length(rtrim(city)), 0) <= 30 AND coalesce(length(rtrim(region)), 0) <= 30 AND coalesce(length(rtrim(postalcode)), 0) <= 10 AND coalesce(length(rtrim(country)), 0) <= 30 AND coalesce(length(rtrim(phone)), 0) <= 24 AND coalesce(length(rtrim(fax)), 0) <= 24),
typed AS (SELECT * FROM cok WHERE customerid IN (SELECT customerid FROM cok GROUP BY customerid HAVING count(*) = 1)), per_key AS (
    SELECT orderid, productid, customerid, count(*) AS rows FROM fact GROUP BY ALL
)
SELECT 'duplicate_fact_key' AS rule, * FROM per_key WHERE rows > 1
UNION ALL
SELECT 'null_customer', * FROM per_key WHERE customerid IS NULL
UNION ALL
SELECT 'missing_customer', * FROM per_key
WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM typed)
UNION ALL
SELECT 'missing_order', * FROM per_key WHERE orderid NOT IN (SELECT orderid FROM latest)
UNION ALL
SELECT 'missing_product', * FROM per_key
WHERE productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
