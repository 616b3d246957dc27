SELECT order_id,
    count(*) AS line_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT order_number) AS order_number_count,
    count(DISTINCT (order_dow, order_hour_of_day)) AS time_count,
    max(add_to_cart_order) - count(DISTINCT add_to_cart_order) AS missing_positions,
    count(*) - count(DISTINCT add_to_cart_order) AS surplus_lines
FROM silver_events
GROUP BY order_id
HAVING user_count > 1 OR order_number_count > 1 OR time_count > 1 OR missing_positions > 0 OR surplus_lines > 0
