WITH customers AS (
    SELECT lower(email) AS email,
           ((SELECT timezone('UTC', max(created_at))::DATE FROM shop_orders)
            - timezone('UTC', max(created_at))::DATE)::INTEGER AS recency_days,
           count(*) AS n_orders, sum(total) AS spend
    FROM shop_orders
    GROUP BY lower(email)
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
