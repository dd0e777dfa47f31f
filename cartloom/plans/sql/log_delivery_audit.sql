WITH requests AS (
    SELECT *, count(*) AS copies, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS delay
    FROM (
        SELECT 'catalog_uploads' AS log_name, upload_id AS seq, ts, logged_at FROM catalog_uploads
        UNION ALL SELECT 'order_requests', seq, ts, logged_at FROM order_requests
        UNION ALL SELECT 'order_commands', seq, ts, logged_at FROM order_commands
        UNION ALL SELECT 'account_requests', seq, ts, logged_at FROM account_requests
        UNION ALL SELECT 'search_requests', seq, ts, logged_at FROM search_requests
    )
    GROUP BY log_name, seq, ts, logged_at
), compared AS (
    SELECT *, min(logged_at) OVER (PARTITION BY log_name ORDER BY seq DESC) < logged_at AS is_overtaken FROM requests
)
SELECT log_name, timezone('UTC', ts)::DATE AS day, count(*) AS n_requests, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (delay > 600) AS n_late, floor(max(delay))::BIGINT AS max_delay_seconds,
       count(*) FILTER (is_overtaken) AS n_overtaken
FROM compared
GROUP BY log_name, day
