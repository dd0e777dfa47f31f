-- uses: stored_lines, price_order_items, order_request_documents
WITH searches AS (
    SELECT DISTINCT seq, ts, lower(email) AS email, lower(name_term) AS term FROM search_requests WHERE name_term <> ''
), bought AS (
    SELECT lower(email) AS email, created_at AS ts, lower(name) AS name FROM stored_lines
    UNION ALL
    SELECT lower(email), ts, lower(name)
    FROM price_order_items JOIN order_request_documents USING (seq) JOIN products USING (product_id)
), converted AS (
    SELECT DISTINCT seq
    FROM searches s JOIN bought b USING (email)
    WHERE epoch_us(b.ts) - epoch_us(s.ts) BETWEEN 0 AND 3600e6 AND name LIKE '%' || term || '%' ESCAPE '\'
)
SELECT term, count(*) AS n_searches, count(converted.seq) AS n_converted, n_converted / n_searches AS conversion
FROM searches LEFT JOIN converted USING (seq)
GROUP BY term
