-- uses: stored_lines
WITH items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n FROM stored_lines
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
