SELECT user_id,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    (200 * total_products + total_orders) // (2 * total_orders) / 100 AS avg_cart_size,
    (20000 * total_reorders + total_products) // (2 * total_products) / 10000 AS reorder_rate
FROM silver_events
GROUP BY user_id
