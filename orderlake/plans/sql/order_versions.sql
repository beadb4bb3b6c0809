-- Orders exported in several distinct versions.
WITH v AS (SELECT DISTINCT * FROM order_headers)
SELECT orderid, count(*) AS versions, min(extracted_at) AS first_extracted, max(extracted_at) AS last_extracted,
       arg_min_null(freight, extracted_at) AS first_freight, arg_max_null(freight, extracted_at) AS last_freight,
       arg_min_null(shippeddate, extracted_at) IS DISTINCT FROM arg_max_null(shippeddate, extracted_at) AS shipped_changed
FROM v GROUP BY orderid HAVING count(*) >= 2
