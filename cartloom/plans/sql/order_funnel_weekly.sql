-- uses: apply_order_commands
SELECT date_trunc('week', timezone('UTC', created_at))::DATE AS week,
       count(*) AS n_orders,
       count(*) FILTER (state IN ('Paid', 'InDelivery', 'Delivered')) AS n_paid,
       count(*) FILTER (state IN ('InDelivery', 'Delivered')) AS n_picked_up,
       count(*) FILTER (state = 'Delivered') AS n_delivered,
       n_delivered / n_orders AS delivered_share
FROM apply_order_commands JOIN shop_orders USING (order_id)
GROUP BY week
