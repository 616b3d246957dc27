SELECT order_hour_of_day,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    count(DISTINCT user_id) AS unique_users,
    (20000 * total_reorders + total_products) // (2 * total_products) / 10000 AS reorder_rate
FROM silver_events
GROUP BY order_hour_of_day
