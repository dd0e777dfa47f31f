-- uses: account_request_faults
SELECT seq, coalesce(fault, if(stored_id IS NOT NULL, 'Email already exists.', NULL)) AS error
FROM account_request_faults
WHERE is_sign_up
