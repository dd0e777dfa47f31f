-- The distinct links whose product and category are both stored.
SELECT DISTINCT product_id, category_id, categories.name AS category_name
FROM product_categories
JOIN categories USING (category_id)
JOIN products USING (product_id)
