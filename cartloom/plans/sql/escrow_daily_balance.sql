-- uses: accepted_commands
WITH days AS (
    SELECT unnest(generate_series(timezone('UTC', min(ts))::DATE,
                                  timezone('UTC', max(ts))::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM order_commands
), flows AS (
    SELECT day, sum(if(action = 'pay', wei, 0)) AS paid_in, sum(if(action = 'deliver', wei, 0)) AS paid_out
    FROM days LEFT JOIN accepted_commands ON day = timezone('UTC', ts)::DATE
    GROUP BY day
)
SELECT day, paid_in::VARCHAR AS paid_in_wei, paid_out::VARCHAR AS paid_out_wei,
       ((SELECT coalesce(sum(amount_wei::HUGEINT), 0) FROM escrows WHERE state IN ('Paid', 'InDelivery'))
        + sum(paid_in - paid_out) OVER (ORDER BY day))::VARCHAR AS held_wei
FROM flows
