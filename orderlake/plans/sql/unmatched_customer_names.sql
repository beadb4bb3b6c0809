-- Sale request names matching no company exactly.
WITH names AS (
    SELECT who, count(*) AS requests FROM sale_requests WHERE who IS NOT NULL GROUP BY who
), unmatched AS (
    SELECT * FROM names WHERE who NOT IN (SELECT companyname FROM customers WHERE companyname IS NOT NULL)
), norm AS (
    SELECT lower(trim(companyname)) AS n, min(rtrim(customerid)) AS suggested_customerid,
           count(DISTINCT rtrim(customerid)) AS candidates
    FROM customers WHERE companyname IS NOT NULL GROUP BY 1
)
SELECT u.who, u.requests, n.suggested_customerid, coalesce(n.candidates, 0) AS candidates
FROM unmatched u LEFT JOIN norm n ON n.n = lower(trim(u.who))
