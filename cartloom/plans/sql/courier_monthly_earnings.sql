-- uses: accepted_commands
WITH earnings AS (
    SELECT strftime(timezone('UTC', ts), '%Y-%m') AS month, lower(courier) AS wallet,
           count(*) AS n_deliveries, sum(wei - owner_part) AS earned
    FROM accepted_commands
    WHERE action = 'deliver'
    GROUP BY ALL
)
SELECT month, wallet AS courier_address, n_deliveries, earned::VARCHAR AS earned_wei,
       rank() OVER (PARTITION BY month ORDER BY earned DESC) AS position
FROM earnings
