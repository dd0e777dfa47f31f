-- uses: order_request_documents
WITH lists AS (
    SELECT seq, json_extract(document, '$.requests[*]') AS entries
    FROM order_request_documents
    WHERE json_type(document, '$.requests') = 'ARRAY'
), entries AS (
    SELECT seq, unnest(range(len(entries)))::INTEGER AS position, unnest(entries) AS entry FROM lists
), typed AS (
    SELECT seq, position,
           json_type(entry, '$.id') AS id_type,
           json_type(entry, '$.quantity') AS quantity_type,
           if(id_type LIKE '%BIGINT', try_cast(entry ->> '$.id' AS BIGINT), NULL) AS product_id,
           if(quantity_type LIKE '%BIGINT', try_cast(entry ->> '$.quantity' AS BIGINT), NULL) AS quantity
    FROM entries
)
SELECT seq, position,
       CASE WHEN id_type IS NULL THEN 'absent' WHEN id_type = 'NULL' THEN 'null'
            WHEN product_id IS NULL THEN 'other' ELSE 'integer' END AS id_kind,
       product_id,
       CASE WHEN quantity_type IS NULL THEN 'absent' WHEN quantity_type = 'NULL' THEN 'null'
            WHEN quantity IS NULL THEN 'other' ELSE 'integer' END AS quantity_kind,
       quantity
FROM typed
