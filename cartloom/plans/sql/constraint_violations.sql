WITH rows AS (
    SELECT 'products' AS table_name, product_id::VARCHAR AS row_key,
           product_id + price IS NULL OR name IS NULL AS has_null, length(name) AS longest,
           [if(count(name) OVER (PARTITION BY lower(name)) > 1, 'duplicate_name', NULL)] AS rules
    FROM products
    UNION ALL
    SELECT 'categories', category_id, category_id IS NULL OR name IS NULL, length(name), []
    FROM categories
    UNION ALL
    SELECT 'product_categories', link_id, link_id || ':' || product_id || category_id IS NULL, 0,
           [if(product_id IN (SELECT product_id FROM products), NULL, 'missing_product'),
            if(category_id IN (SELECT category_id FROM categories), NULL, 'missing_category')]
    FROM product_categories
    UNION ALL
    SELECT 'shop_orders', order_id, status || order_id || created_at || total || email IS NULL,
           greatest(length(status), length(email)), []
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_id || ':' || product_id,
           order_id || ':' || product_id || unit_price || quantity IS NULL, 0,
           [if(product_id IN (SELECT product_id FROM products), NULL, 'missing_product'),
            if(order_id IN (SELECT order_id FROM shop_orders), NULL, 'missing_order')]
    FROM order_items
    UNION ALL
    SELECT 'escrows', order_id, state || order_id || customer_address || courier_address || amount_wei IS NULL,
           greatest(length(state), length(customer_address), length(courier_address)),
           [if(order_id IN (SELECT order_id FROM shop_orders), NULL, 'missing_order')]
    FROM escrows
    UNION ALL
    SELECT 'accounts', user_id, email || user_id || forename || surname || role_id IS NULL,
           greatest(length(email), length(forename), length(surname)),
           [if(count(email) OVER (PARTITION BY lower(email)) > 1, 'duplicate_email', NULL),
            if(role_id IN (1, 2, 3), NULL, 'missing_role')]
    FROM accounts
), flagged AS (
    SELECT table_name, row_key,
           rules || [if(has_null, 'null_value', NULL),
                     if(longest > 256, 'too_long', NULL),
                     if(count(*) OVER (PARTITION BY table_name, row_key) > 1, 'duplicate_key', NULL)] AS rules
    FROM rows
)
SELECT DISTINCT * FROM (SELECT table_name, unnest(rules) AS rule, row_key FROM flagged) WHERE rule IS NOT NULL
