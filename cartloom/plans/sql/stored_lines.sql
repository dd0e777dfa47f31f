-- The order items whose product and order are both stored.
SELECT *, (unit_price::DECIMAL(38, 2) * quantity)::DECIMAL(38, 2) AS amount
FROM order_items
JOIN products USING (product_id)
JOIN shop_orders USING (order_id)
