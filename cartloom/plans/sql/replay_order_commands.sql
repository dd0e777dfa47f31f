-- uses: command_checks, sound_commands, order_steps
WITH arrivals AS (
    SELECT *,
           CASE WHEN delivered_seq < seq THEN 'COMPLETE' WHEN picked_seq < seq THEN 'PENDING'
                ELSE status END AS status_then,
           CASE WHEN delivered_seq < seq THEN 'Delivered' WHEN picked_seq < seq THEN 'InDelivery'
                WHEN paid_seq < seq THEN 'Paid' ELSE state END AS state_then,
           if(picked_seq < seq, courier, courier_address) AS courier_then
    FROM sound_commands LEFT JOIN order_steps USING (order_id)
)
SELECT seq, c.order_id,
       CASE
           WHEN c.error IS NOT NULL THEN c.error
           WHEN action = 'pay' THEN CASE
               WHEN state_then <> 'Created' THEN 'Transfer already complete.'
               WHEN balance_wei < amount_wei + coalesce(fee_wei, 0) THEN 'Insufficient funds' END
           WHEN action = 'pick_up' THEN CASE
               WHEN status_then <> 'CREATED' THEN 'Invalid order id.'
               WHEN c.address_error IS NOT NULL THEN c.address_error
               WHEN state_then <> 'Paid' THEN 'Transfer not complete.'
               WHEN courier_then <> nobody THEN 'Delivery not complete.' END
           WHEN status_then <> 'PENDING' THEN 'Invalid order id.'
           WHEN lower(actor_address) IS DISTINCT FROM lower(customer_address) THEN 'Invalid customer account.'
           WHEN state_then = 'Created' THEN 'Transfer not complete.'
           WHEN state_then <> 'InDelivery' OR courier_then = nobody THEN 'Delivery not complete.'
       END AS error
FROM command_checks c LEFT JOIN arrivals USING (seq)
