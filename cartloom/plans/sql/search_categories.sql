-- uses: stored_links
SELECT category_id, category_name AS name, count(*) AS n_products
FROM stored_links JOIN products USING (product_id)
WHERE lower(products.name) LIKE '%o_k%' AND lower(category_name) LIKE '%ing%'
GROUP BY category_id, category_name
