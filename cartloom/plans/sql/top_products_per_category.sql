-- uses: stored_lines, stored_links
WITH sales AS (
    SELECT product_id, name, sum(quantity)::BIGINT AS sold FROM stored_lines WHERE status = 'COMPLETE' GROUP BY ALL
)
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY sold DESC, product_id)::INTEGER AS position,
       product_id, name, sold
FROM sales JOIN stored_links USING (product_id)
WHERE sold > 0
QUALIFY position <= 5
