-- uses: order_lines_table, stored_links
WITH delivered AS (
    FROM order_lines_table WHERE status = 'COMPLETE'
), labelled AS (
    SELECT delivered.*, coalesce(category_id::VARCHAR, 'NONE') AS category
    FROM delivered LEFT JOIN stored_links USING (product_id)
    UNION ALL
    SELECT *, 'ALL' FROM delivered
)
SELECT category, coalesce(order_month, 'ALL') AS month, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       count(DISTINCT order_id) AS n_orders
FROM labelled
GROUP BY GROUPING SETS ((category, order_month), (category))
