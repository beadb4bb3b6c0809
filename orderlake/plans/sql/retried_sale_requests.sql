WITH calls AS (
  SELECT *, row_number() OVER call AS place,
         coalesce(received_at - lag(received_at) OVER call <= INTERVAL 10 MINUTE, false) AS retry
  FROM sale_requests
  WINDOW call AS (PARTITION BY who, what, price, quantity, e_id ORDER BY received_at, seq)),
chains AS (
  SELECT *, sum(CASE WHEN retry THEN 0 ELSE 1 END) OVER (
    PARTITION BY who, what, price, quantity, e_id ORDER BY place) AS chain
  FROM calls)
SELECT seq, first_seq, attempt FROM (
  SELECT seq, retry,
         first_value(seq) OVER w AS first_seq,
         row_number() OVER w AS attempt
  FROM chains
  WINDOW w AS (PARTITION BY who, what, price, quantity, e_id, chain ORDER BY place))
WHERE retry
