-- uses: product_category_lists, stored_links
SELECT *
FROM product_category_lists
WHERE lower(name) LIKE '%o_k%'
  AND product_id IN (SELECT product_id FROM stored_links WHERE lower(category_name) LIKE '%ing%')
