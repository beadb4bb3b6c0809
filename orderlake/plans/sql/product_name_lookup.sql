-- Key a sale would use for each catalog product name.
SELECT productname, min(productid) FILTER (WHERE discontinued = 0) AS productid,
       count(*) FILTER (WHERE discontinued = 0) AS active, count(*) AS total
FROM products GROUP BY productname
