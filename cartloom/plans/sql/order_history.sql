-- uses: product_category_lists
WITH nested AS (
    SELECT order_id,
           list({categories: p.categories, name: name, price: unit_price, quantity: quantity}
                ORDER BY name, product_id) AS items
    FROM order_items JOIN product_category_lists p USING (product_id)
    GROUP BY order_id
)
SELECT order_id, coalesce(items, []) AS products, total AS price, status,
       strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM shop_orders LEFT JOIN nested USING (order_id)
