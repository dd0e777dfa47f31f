WITH days AS (
    SELECT unnest(generate_series(timezone('UTC', min(created_at))::DATE,
                                  timezone('UTC', max(created_at))::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM shop_orders
), per_day AS (
    SELECT day, count(order_id) AS n_orders, coalesce(sum(total), 0) AS revenue,
           coalesce(sum(total) FILTER (status = 'COMPLETE'), 0) AS completed_revenue
    FROM days LEFT JOIN shop_orders ON day = timezone('UTC', created_at)::DATE
    GROUP BY day
)
SELECT *, sum(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY day) AS revenue_to_date
FROM per_day
