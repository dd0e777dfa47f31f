-- uses: order_steps
SELECT order_id,
       lower(coalesce(courier, e.courier_address)) AS courier_address,
       delivered_at AS settled_at,
       e.amount_wei::VARCHAR AS amount_wei,
       (e.amount_wei::HUGEINT * 4 // 5)::VARCHAR AS owner_wei,
       (e.amount_wei::HUGEINT - e.amount_wei::HUGEINT * 4 // 5)::VARCHAR AS courier_wei
FROM escrows e LEFT JOIN order_steps USING (order_id)
WHERE state = 'Delivered' OR delivered_at IS NOT NULL
