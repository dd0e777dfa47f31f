-- uses: stored_lines
SELECT product_id, products.name, max(created_at) AS last_ordered_at,
       ((SELECT timezone('UTC', max(created_at))::DATE FROM shop_orders)
        - timezone('UTC', max(created_at))::DATE)::INTEGER AS idle_days
FROM products LEFT JOIN stored_lines USING (product_id)
GROUP BY product_id, products.name
HAVING coalesce(idle_days, 90) >= 90
