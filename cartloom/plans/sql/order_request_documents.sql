-- The distinct order requests, with the body as JSON where it can be read.
SELECT seq, ts, email, try_cast(body AS JSON) AS document
FROM (SELECT DISTINCT * FROM order_requests)
