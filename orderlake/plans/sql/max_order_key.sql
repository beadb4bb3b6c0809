-- Largest order key in the exports.
SELECT max(orderid) AS max_orderid FROM order_headers
