-- uses: stored_links
SELECT product_id, name, price,
       coalesce(list(category_name ORDER BY category_name) FILTER (category_id IS NOT NULL), []) AS categories
FROM products LEFT JOIN stored_links USING (product_id)
GROUP BY product_id, name, price
