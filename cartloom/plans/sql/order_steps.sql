-- Per order, when each step was accepted.
-- uses: accepted_commands
SELECT order_id,
       min(seq) FILTER (action = 'pay') AS paid_seq,
       min(seq) FILTER (action = 'pick_up') AS picked_seq,
       min(seq) FILTER (action = 'deliver') AS delivered_seq,
       min(ts) FILTER (action = 'pay') AS paid_at,
       min(ts) FILTER (action = 'pick_up') AS picked_at,
       min(ts) FILTER (action = 'deliver') AS delivered_at,
       arg_max(courier, seq) AS courier
FROM accepted_commands
GROUP BY order_id
