WITH faulty AS (
    SELECT upload_id
    FROM price_changes
    WHERE price IS NULL OR price <= 0 OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
),
settings AS (
    SELECT product_id, price, ts, upload_id
    FROM price_changes ANTI JOIN faulty USING (upload_id)
    QUALIFY row_number() OVER (PARTITION BY product_id, ts ORDER BY upload_id DESC, line_no DESC) = 1
    UNION ALL
    SELECT product_id, price, NULL, NULL FROM products
),
openings AS (
    FROM settings
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY ts NULLS FIRST)
)
SELECT product_id, row_number() OVER in_turn AS period, price, ts AS valid_from, lead(ts) OVER in_turn AS valid_to, upload_id
FROM openings
WINDOW in_turn AS (PARTITION BY product_id ORDER BY ts NULLS FIRST)
