-- uses: order_request_items, order_request_verdicts
SELECT seq, product_id, price AS unit_price, sum(quantity)::BIGINT AS quantity,
       sum(price::DECIMAL(38, 2) * quantity)::DECIMAL(38, 2) AS amount
FROM order_request_items
JOIN order_request_verdicts USING (seq)
JOIN products USING (product_id)
WHERE error IS NULL
GROUP BY seq, product_id, price
