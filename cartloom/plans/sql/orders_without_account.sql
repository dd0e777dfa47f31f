-- uses: account_request_faults
WITH last_word AS (
    SELECT lower(email) AS email, arg_max(is_sign_up, seq) AS is_held
    FROM account_request_faults
    WHERE fault IS NULL
    GROUP BY lower(email)
), customers AS (
    SELECT lower(email) AS email, bool_or(lower(email) IN (SELECT lower(email) FROM accounts)) AS was_held,
           count(*) AS n_orders, count(*) FILTER (status <> 'COMPLETE') AS n_open,
           coalesce(sum(total) FILTER (status <> 'COMPLETE'), 0) AS open_total
    FROM shop_orders
    GROUP BY lower(email)
)
SELECT email, if(was_held, 'deleted', 'not_stored') AS reason, n_orders, n_open, open_total
FROM customers LEFT JOIN last_word USING (email)
WHERE NOT coalesce(is_held, was_held)
