SELECT user_id, email, forename, surname,
       CASE role_id WHEN 1 THEN ['owner'] WHEN 2 THEN ['customer'] WHEN 3 THEN ['courier'] ELSE [] END AS roles
FROM accounts
