-- uses: apply_order_commands
SELECT row_number() OVER (ORDER BY coalesce(paid_at, created_at), order_id) AS position,
       order_id, email, coalesce(paid_at, created_at) AS waiting_since,
       (amount_wei::HUGEINT - amount_wei::HUGEINT * 4 // 5)::VARCHAR AS courier_wei
FROM apply_order_commands a
JOIN shop_orders USING (order_id)
JOIN escrows USING (order_id)
WHERE a.status = 'CREATED' AND a.state = 'Paid' AND a.courier_address = '0x' || repeat('0', 40)
