WITH terms AS (
    SELECT lower(name_term) AS term, count(DISTINCT seq) AS n_searches
    FROM search_requests
    WHERE regexp_full_match(lower(name_term), '[a-z]{4,}')
    GROUP BY term
), unfound AS MATERIALIZED (
    FROM terms ANTI JOIN (SELECT lower(name) AS name FROM products) ON contains(name, term)
), words AS (
    SELECT word, count(DISTINCT product_id) AS n_products
    FROM (SELECT product_id, unnest(string_split(lower(name), ' ')) AS word FROM products)
    WHERE regexp_full_match(word, '[a-z]+')
    GROUP BY word
)
SELECT term, n_searches, word AS suggestion, levenshtein(term, word)::INTEGER AS distance
FROM unfound LEFT JOIN words ON levenshtein(term, word) <= 2
QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, n_products DESC, word) = 1
