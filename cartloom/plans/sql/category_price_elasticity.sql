-- uses: stored_links
WITH observations AS (
    SELECT category_id, ln(unit_price / price) AS x, ln(quantity) AS y
    FROM order_items JOIN products USING (product_id) JOIN stored_links USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND price > 0
)
SELECT category_id, count(*) AS n_items,
       round(regr_slope(y, x), 6) AS elasticity, round(regr_intercept(y, x), 6) AS intercept
FROM observations
GROUP BY category_id
HAVING count(*) >= 30 AND var_pop(x) > 0.000001
