SELECT order_id,
       count(product_id) AS n_items,
       coalesce(sum(unit_price::DECIMAL(38, 2) * quantity), 0)::DECIMAL(38, 2) AS item_total,
       total - item_total AS difference,
       abs(difference) > 0.10 AS is_off
FROM shop_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_id, total
