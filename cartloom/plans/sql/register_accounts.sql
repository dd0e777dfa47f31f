-- uses: account_request_faults
WITH winners AS (
    SELECT *
    FROM account_request_faults
    WHERE is_sign_up AND fault IS NULL AND stored_id IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY lower(email))
)
SELECT (SELECT coalesce(max(user_id), 0) FROM accounts) + row_number() OVER (ORDER BY seq) AS user_id,
       seq, email, forename, surname, if(action = 'register_customer', 2, 3)::BIGINT AS role_id
FROM winners
