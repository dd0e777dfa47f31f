-- uses: order_request_documents, order_request_verdicts
WITH requests AS (
    SELECT seq, ts, lower(email) AS email, error FROM order_request_documents JOIN order_request_verdicts USING (seq)
), rejected AS (
    SELECT regexp_replace(error, '[0-9]+', 'N') AS error,
           EXISTS (FROM requests later
                   WHERE later.email = r.email AND later.error IS NULL AND later.seq > r.seq
                     AND later.ts <= r.ts + INTERVAL 24 HOUR) AS is_recovered
    FROM requests r
    WHERE r.error IS NOT NULL
)
SELECT error, count(*) AS n_rejected, count(*) FILTER (is_recovered) AS n_recovered,
       n_recovered / n_rejected AS recovered_share
FROM rejected
GROUP BY error
