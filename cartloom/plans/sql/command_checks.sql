-- uses: decoded_commands
SELECT seq, order_id,
       CASE
           WHEN action NOT IN ('pay', 'pick_up', 'deliver') THEN 'Unknown action.'
           WHEN list_contains(caller_roles, if(action = 'pick_up', 'courier', 'customer')) IS NOT TRUE
               THEN 'Missing Authorization Header'
           WHEN id_type IS NULL THEN 'Missing order id.'
           WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders JOIN escrows USING (order_id))
               THEN 'Invalid order id.'
       END AS error,
       CASE
           WHEN action <> 'pick_up' THEN NULL
           WHEN address_type IS NULL OR address = '' THEN 'Missing address.'
           WHEN address_type <> 'VARCHAR' OR NOT regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}')
               THEN 'Invalid address.'
       END AS address_error
FROM decoded_commands
