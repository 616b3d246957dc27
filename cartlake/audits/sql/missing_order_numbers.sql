SELECT user_id,
    lag(order_number, 1, 0) OVER (PARTITION BY user_id ORDER BY order_number) + 1 AS first_missing,
    order_number - 1 AS last_missing,
    order_number - first_missing AS missing_orders
FROM (SELECT DISTINCT user_id, order_number FROM silver_events)
QUALIFY missing_orders > 0
