-- The commands that pass the checks of role and id, with their order's stored status and escrow.
-- uses: decoded_commands, command_checks
SELECT *, '0x' || repeat('0', 40) AS nobody
FROM decoded_commands
JOIN (SELECT seq, address_error FROM command_checks WHERE error IS NULL) USING (seq)
JOIN (SELECT order_id, status FROM shop_orders) USING (order_id)
JOIN escrows USING (order_id)
