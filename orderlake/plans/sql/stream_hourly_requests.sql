-- Requests, units and distinct customer names per hour of request time.
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS requests,
       coalesce(sum(quantity), 0) AS units, count(DISTINCT who) AS customers
FROM sale_requests GROUP BY 1
