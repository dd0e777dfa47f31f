-- uses: order_steps
SELECT order_id,
       CASE WHEN delivered_at IS NOT NULL THEN 'COMPLETE' WHEN picked_at IS NOT NULL THEN 'PENDING'
            ELSE o.status END AS status,
       CASE WHEN delivered_at IS NOT NULL THEN 'Delivered' WHEN picked_at IS NOT NULL THEN 'InDelivery'
            WHEN paid_at IS NOT NULL THEN 'Paid' ELSE e.state END AS state,
       coalesce(courier, e.courier_address) AS courier_address,
       paid_at, picked_at, delivered_at
FROM shop_orders o
LEFT JOIN escrows e USING (order_id)
LEFT JOIN order_steps USING (order_id)
