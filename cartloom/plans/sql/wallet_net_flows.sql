-- uses: accepted_commands
WITH entries AS (
    SELECT coalesce(lower(actor_address), 'unknown') AS wallet, wei AS paid, coalesce(fee_wei, 0)::HUGEINT AS fees,
           0 AS received, lower(actor_address) IS DISTINCT FROM lower(customer_address) AS is_for_other
    FROM accepted_commands WHERE action = 'pay'
    UNION ALL
    SELECT 'owner', 0, 0, owner_part, false FROM accepted_commands WHERE action = 'deliver'
    UNION ALL
    SELECT lower(courier), 0, 0, wei - owner_part, false FROM accepted_commands WHERE action = 'deliver'
)
SELECT wallet, sum(paid)::VARCHAR AS paid_wei, sum(fees)::VARCHAR AS fees_wei, sum(received)::VARCHAR AS received_wei,
       sum(received - paid - fees)::VARCHAR AS net_wei, count(*) FILTER (is_for_other) AS n_paid_for_others
FROM entries
GROUP BY wallet
