-- uses: order_request_documents, order_request_items
WITH faults AS (
    SELECT seq, position,
           CASE
               WHEN id_kind = 'absent' THEN 'Product id is missing'
               WHEN quantity_kind = 'absent' THEN 'Product quantity is missing'
               WHEN coalesce(product_id, -1) < 0 THEN 'Invalid product id'
               WHEN coalesce(quantity, -1) NOT BETWEEN 0 AND 2147483647 THEN 'Invalid product quantity'
               WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'Invalid product'
           END || ' for request number ' || position || '.' AS fault
    FROM order_request_items
)
SELECT seq,
       CASE
           WHEN json_type(document, '$.requests') IS DISTINCT FROM 'ARRAY' THEN 'Field requests is missing.'
           WHEN fault IS NOT NULL THEN fault
           WHEN json_type(document, '$.address') IS NULL OR (document ->> '$.address') = ''
               THEN 'Field address is missing.'
           WHEN json_type(document, '$.address') <> 'VARCHAR'
                OR NOT regexp_full_match(document ->> '$.address', '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.'
       END AS error
FROM order_request_documents
LEFT JOIN (SELECT seq, arg_min(fault, position) AS fault FROM faults WHERE fault IS NOT NULL GROUP BY seq) USING (seq)
