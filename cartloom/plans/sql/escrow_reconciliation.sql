WITH paired AS (FROM shop_orders JOIN escrows USING (order_id))
SELECT order_id, 'no_escrow' AS problem FROM shop_orders ANTI JOIN escrows USING (order_id)
UNION ALL
SELECT order_id, 'no_order' FROM escrows ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT order_id, 'state_mismatch' FROM paired
WHERE status || '/' || state NOT IN ('CREATED/Created', 'CREATED/Paid', 'PENDING/InDelivery', 'COMPLETE/Delivered')
UNION ALL
SELECT order_id, 'courier_mismatch' FROM paired
WHERE (courier_address = '0x' || repeat('0', 40)) = (state IN ('InDelivery', 'Delivered'))
UNION ALL
SELECT order_id, 'amount_mismatch' FROM paired
WHERE abs(amount_wei::HUGEINT - (total::DECIMAL(38, 2) * 100)::HUGEINT * 6200000000000) > 62000000000000
