-- uses: apply_order_commands
WITH aged AS (
    SELECT order_id, created_at, total, coalesce(state, 'none') AS state,
           timezone('UTC', greatest((SELECT max(created_at) FROM shop_orders),
                                    (SELECT max(ts) FROM order_commands)))::DATE
               - timezone('UTC', created_at)::DATE AS age
    FROM apply_order_commands a JOIN shop_orders USING (order_id)
    WHERE a.status <> 'COMPLETE'
)
SELECT state,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_band,
       count(*) AS n_orders, sum(total) AS total, first(order_id ORDER BY created_at, order_id) AS oldest_order_id
FROM aged
GROUP BY state, age_band
