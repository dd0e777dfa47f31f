-- The distinct account requests, with what is wrong with a sign-up's own fields.
SELECT DISTINCT seq, action, email, forename, surname,
       action IN ('register_customer', 'register_courier') AS is_sign_up,
       CASE
           WHEN action = 'delete' THEN NULL
           WHEN NOT is_sign_up THEN 'Unknown action.'
           WHEN coalesce(forename, '') = '' THEN 'Field forename is missing.'
           WHEN coalesce(surname, '') = '' THEN 'Field surname is missing.'
           WHEN coalesce(email, '') = '' THEN 'Field email is missing.'
           WHEN coalesce(password, '') = '' THEN 'Field password is missing.'
           WHEN NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]{2}') THEN 'Invalid email.'
           WHEN NOT (length(password) BETWEEN 8 AND 256
                     AND regexp_matches(password, '\p{Ll}')
                     AND regexp_matches(password, '\p{Lu}')
                     AND regexp_matches(password, '\p{Nd}')) THEN 'Invalid password.'
       END AS fault,
       (SELECT min(user_id) FROM accounts a WHERE lower(a.email) = lower(r.email)) AS stored_id
FROM account_requests r
