-- uses: stored_links
WITH searches AS (
    SELECT DISTINCT seq, '%' || lower(coalesce(name_term, '')) || '%' AS name_pattern,
           '%' || lower(coalesce(category_term, '')) || '%' AS category_pattern
    FROM search_requests
), name_hits AS MATERIALIZED (
    SELECT name_pattern, product_id
    FROM (SELECT DISTINCT name_pattern FROM searches)
    JOIN (SELECT product_id, lower(name) AS name FROM products) ON name LIKE name_pattern ESCAPE '\'
), answers AS (
    SELECT name_pattern, category_pattern, count(DISTINCT product_id) AS n_products,
           count(DISTINCT category_id) AS n_categories, min(product_id) AS first_product_id
    FROM (SELECT DISTINCT name_pattern, category_pattern FROM searches)
    JOIN name_hits USING (name_pattern)
    JOIN stored_links USING (product_id)
    WHERE lower(category_name) LIKE category_pattern ESCAPE '\'
    GROUP BY ALL
)
SELECT seq, coalesce(n_products, 0) AS n_products, coalesce(n_categories, 0) AS n_categories, first_product_id
FROM searches LEFT JOIN answers USING (name_pattern, category_pattern)
