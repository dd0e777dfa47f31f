-- uses: order_request_documents, order_request_verdicts, price_order_items
WITH used_ids AS (
    SELECT order_id FROM shop_orders UNION ALL SELECT order_id FROM order_items UNION ALL SELECT order_id FROM escrows
), totals AS (
    SELECT seq, count(*) AS n, sum(amount) AS amount FROM price_order_items GROUP BY seq
)
SELECT (SELECT coalesce(max(order_id), 0) FROM used_ids) + row_number() OVER (ORDER BY seq) AS order_id,
       seq, ts AS created_at, email, 'CREATED' AS status,
       coalesce(n, 0) AS n_items,
       coalesce(amount, 0)::DECIMAL(38, 2) AS total,
       '0x' || lower(right(document ->> '$.address', 40)) AS customer_address,
       ((total * 100)::HUGEINT * 6200000000000)::VARCHAR AS amount_wei
FROM order_request_documents
JOIN order_request_verdicts USING (seq)
LEFT JOIN totals USING (seq)
WHERE error IS NULL
