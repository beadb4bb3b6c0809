-- Orders of the company with the most order lines, with lines and value.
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
), who AS (
    SELECT c.companyname FROM fact f JOIN customers c ON rtrim(c.customerid) = f.customerid
    WHERE c.companyname IS NOT NULL
    GROUP BY c.companyname ORDER BY count(*) DESC, c.companyname ASC LIMIT 1
)
SELECT orderid, customerid, orderdate, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       coalesce(sum(unitprice * quantity), 0) AS value
FROM fact
WHERE customerid IN (SELECT rtrim(customerid) FROM customers WHERE companyname = (SELECT companyname FROM who))
GROUP BY orderid, customerid, orderdate
