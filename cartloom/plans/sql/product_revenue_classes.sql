-- uses: stored_lines
WITH revenues AS (
    SELECT product_id, coalesce(sum(amount) FILTER (status = 'COMPLETE'), 0) AS revenue
    FROM products LEFT JOIN stored_lines USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS cumulative_revenue,
           sum(revenue) OVER () AS whole
    FROM revenues
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (whole),
       CASE
           WHEN revenue > 0 AND (cumulative_revenue - revenue) * 100 < whole * 80 THEN 'A'
           WHEN revenue > 0 AND (cumulative_revenue - revenue) * 100 < whole * 95 THEN 'B'
           ELSE 'C'
       END AS revenue_class
FROM ranked
