-- The commands that take effect, with the courier that each leaves on the escrow.
-- uses: sound_commands
WITH pays AS (
    SELECT *, courier_address AS courier
    FROM sound_commands
    WHERE action = 'pay' AND state = 'Created' AND (balance_wei < amount_wei + coalesce(fee_wei, 0)) IS NOT TRUE
    QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
), pick_ups AS (
    SELECT c.*, '0x' || lower(right(c.address, 40)) AS courier
    FROM sound_commands c LEFT JOIN pays p USING (order_id)
    WHERE c.action = 'pick_up' AND c.status = 'CREATED' AND c.address_error IS NULL
      AND (c.state = 'Paid' OR p.seq < c.seq) AND c.courier_address = c.nobody
    QUALIFY c.seq = min(c.seq) OVER (PARTITION BY order_id)
), deliveries AS (
    SELECT c.*, coalesce(p.courier, c.courier_address) AS courier
    FROM sound_commands c LEFT JOIN pick_ups p USING (order_id)
    WHERE c.action = 'deliver' AND lower(c.actor_address) = lower(c.customer_address)
      AND (c.status = 'PENDING' AND c.state = 'InDelivery' OR p.seq < c.seq)
      AND coalesce(p.courier, c.courier_address) <> c.nobody
    QUALIFY c.seq = min(c.seq) OVER (PARTITION BY order_id)
)
SELECT *, amount_wei::HUGEINT AS wei, amount_wei::HUGEINT * 4 // 5 AS owner_part
FROM (FROM pays UNION ALL FROM pick_ups UNION ALL FROM deliveries)
