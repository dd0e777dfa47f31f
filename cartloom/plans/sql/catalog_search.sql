-- uses: product_category_lists, stored_links
WITH matches AS (
    SELECT *
    FROM stored_links JOIN products USING (product_id)
    WHERE lower(name) LIKE '%lamp%' AND lower(category_name) LIKE '%home%'
)
SELECT (SELECT coalesce(list(category_name ORDER BY category_name), [])
        FROM (SELECT DISTINCT category_id, category_name FROM matches)) AS categories,
       (SELECT coalesce(list({categories: p.categories, id: product_id, name: name, price: price}
                             ORDER BY product_id), [])
        FROM product_category_lists p
        WHERE product_id IN (SELECT product_id FROM matches)) AS products
