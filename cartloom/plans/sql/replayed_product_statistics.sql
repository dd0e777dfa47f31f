-- The product report after the command log.
-- uses: stored_lines, apply_order_commands
SELECT name,
       sum(if(a.status = 'COMPLETE', quantity, 0))::BIGINT AS sold,
       sum(if(a.status = 'CREATED', quantity, 0))::BIGINT AS waiting
FROM stored_lines JOIN apply_order_commands a USING (order_id)
GROUP BY name
