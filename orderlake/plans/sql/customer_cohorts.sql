-- Customer retention by first-order cohort.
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
), act AS (
    SELECT DISTINCT customerid, year(orderdate) * 12 + month(orderdate) - 1 AS ym
    FROM fact WHERE customerid IS NOT NULL AND orderdate IS NOT NULL
), c AS (
    SELECT *, min(ym) OVER (PARTITION BY customerid) AS cohort FROM act
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM c WHERE ym = cohort GROUP BY cohort
)
SELECT c.cohort // 12 AS cohort_year, c.cohort % 12 + 1 AS cohort_month, c.ym - c.cohort AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM c JOIN sizes s ON s.cohort = c.cohort GROUP BY 1, 2, 3
