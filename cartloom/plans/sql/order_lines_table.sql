-- uses: stored_lines
SELECT order_id, product_id, name, email, status, created_at, unit_price, quantity, amount,
       strftime(timezone('UTC', created_at), '%Y-%m') AS order_month
FROM stored_lines
