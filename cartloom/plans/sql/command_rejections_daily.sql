-- uses: decoded_commands, replay_order_commands
WITH counts AS (
    SELECT timezone('UTC', ts)::DATE AS day, action, coalesce(error, 'accepted') AS outcome, count(*) AS n_commands
    FROM replay_order_commands JOIN decoded_commands USING (seq)
    GROUP BY ALL
)
SELECT *, n_commands / sum(n_commands) OVER (PARTITION BY day, action) AS share FROM counts
