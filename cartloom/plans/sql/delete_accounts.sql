-- uses: account_request_faults
SELECT seq,
       if(seq = min(seq) OVER (PARTITION BY lower(email)), stored_id, NULL) AS user_id,
       if(user_id IS NULL, 'Unknown user.', NULL) AS error
FROM account_request_faults
WHERE action = 'delete'
