WITH latest AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) = 1),
dated AS (SELECT * FROM latest WHERE orderdate IS NOT NULL),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(orderdate)), max(orderdate)::TIMESTAMP,
                                      INTERVAL 1 MONTH)) AS m FROM dated))
SELECT month_end,
       count(o.orderid) AS open_orders,
       count(o.orderid) FILTER (WHERE o.requireddate < month_end) AS overdue
FROM months LEFT JOIN dated o
  ON o.orderdate <= month_end AND (o.shippeddate IS NULL OR o.shippeddate > month_end)
GROUP BY month_end
