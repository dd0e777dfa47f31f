WITH RECURSIVE uses AS (
    SELECT DISTINCT lower(email) AS email, lower(customer_address) AS wallet
    FROM shop_orders JOIN escrows USING (order_id)
), connected AS (
    SELECT DISTINCT lower(email) AS email, lower(email) AS other FROM shop_orders
    UNION
    SELECT c.email, b.email FROM connected c JOIN uses a ON a.email = c.other JOIN uses b ON b.wallet = a.wallet
)
SELECT email, min(other) AS cluster, count(*) AS cluster_size FROM connected GROUP BY email
