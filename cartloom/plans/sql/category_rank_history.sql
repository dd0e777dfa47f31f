-- uses: stored_lines, order_steps, category_statistics
WITH months AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', timezone('UTC', min(ts))),
                                           timezone('UTC', max(ts)), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM order_commands
), gains AS (
    SELECT category_id, strftime(timezone('UTC', delivered_at), '%Y-%m') AS month, quantity
    FROM stored_lines JOIN order_steps USING (order_id) JOIN product_categories USING (product_id)
), standings AS (
    SELECT m.month, category_id, name, s.position AS stored_position,
           s.delivered_count + (SELECT coalesce(sum(quantity), 0) FROM gains g
                                WHERE g.category_id = s.category_id AND g.month <= m.month) AS units
    FROM category_statistics s, months m
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC, name, category_id) AS position FROM standings
)
SELECT month, category_id, units::BIGINT AS delivered_count, position,
       coalesce(lag(position) OVER (PARTITION BY category_id ORDER BY month), stored_position)
           - position AS places_gained
FROM ranked
