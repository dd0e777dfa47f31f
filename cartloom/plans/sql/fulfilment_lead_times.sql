-- uses: order_steps
WITH durations AS (
    SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month,
           unnest(['payment', 'pick_up', 'delivery', 'whole']) AS stage,
           floor((epoch_us(unnest([paid_at, picked_at, delivered_at, delivered_at]))
                  - epoch_us(unnest([created_at, paid_at, picked_at, created_at]))) / 1e6)::BIGINT AS seconds
    FROM order_steps JOIN shop_orders USING (order_id)
), sorted AS (
    SELECT month, stage, count(*) AS n, list(seconds ORDER BY seconds) AS ascending
    FROM durations
    WHERE seconds IS NOT NULL
    GROUP BY month, stage
)
SELECT month, stage, n AS n_orders, ascending[(n + 1) // 2] AS p50_seconds,
       ascending[(9 * n + 9) // 10] AS p90_seconds, ascending[n] AS max_seconds
FROM sorted
