-- uses: product_statistics, replayed_product_statistics
SELECT name, n.sold, n.waiting, n.sold - o.sold AS sold_change, n.waiting - o.waiting AS waiting_change
FROM replayed_product_statistics n JOIN product_statistics o USING (name)
WHERE n.sold <> o.sold OR n.waiting <> o.waiting
