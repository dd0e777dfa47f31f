WITH grouped AS (
    SELECT *, min(category_id) OVER (PARTITION BY lower(name)) AS survivor_id FROM categories
)
SELECT 'categories' AS table_name, category_id AS row_id, category_id, name, NULL::BIGINT AS product_id
FROM grouped
WHERE category_id = survivor_id
UNION ALL
SELECT 'product_categories', link_id, coalesce(survivor_id, category_id), NULL, product_id
FROM product_categories LEFT JOIN grouped USING (category_id)
