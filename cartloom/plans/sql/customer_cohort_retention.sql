WITH orders AS (
    SELECT lower(email) AS customer, total, date_trunc('month', timezone('UTC', created_at)) AS month,
           min(month) OVER (PARTITION BY lower(email)) AS first_month
    FROM shop_orders
), grid AS (
    SELECT first_month, count(DISTINCT customer) AS cohort_size,
           unnest(generate_series(0, date_diff('month', first_month, (SELECT max(month) FROM orders))))::INTEGER
               AS months_since
    FROM orders
    GROUP BY first_month
)
SELECT strftime(g.first_month, '%Y-%m') AS cohort, months_since, cohort_size, count(DISTINCT customer) AS n_active,
       coalesce(sum(total), 0) AS revenue, n_active / cohort_size AS retention
FROM grid g
LEFT JOIN orders o ON o.first_month = g.first_month AND date_diff('month', o.first_month, o.month) = months_since
GROUP BY g.first_month, months_since, cohort_size
