-- uses: stored_lines
WITH marked AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price)
           OVER (PARTITION BY product_id ORDER BY created_at, order_id) AS opens
    FROM stored_lines
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY created_at, order_id) AS period FROM marked
)
SELECT product_id, period, unit_price, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY product_id ORDER BY period) AS valid_to,
       sum(quantity)::BIGINT AS units, unit_price::DECIMAL(38, 2) - price AS price_gap
FROM numbered
GROUP BY product_id, period, unit_price, price
