-- uses: sound_commands, replay_order_commands, order_steps
SELECT order_id, count(*) AS n_declined, min(ts) AS first_declined_at, min(amount_wei)::VARCHAR AS amount_wei, paid_at
FROM replay_order_commands
JOIN sound_commands USING (seq, order_id)
LEFT JOIN order_steps USING (order_id)
WHERE error = 'Insufficient funds'
GROUP BY order_id, paid_at
