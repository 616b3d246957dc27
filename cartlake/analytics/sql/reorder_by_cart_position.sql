SELECT add_to_cart_order,
    count(*) AS total_products,
    count(DISTINCT order_id) AS total_orders,
    sum(reordered)::BIGINT AS total_reorders,
    (20000 * total_reorders + total_products) // (2 * total_products) / 10000 AS reorder_rate,
    sum(count(*)) OVER (ORDER BY add_to_cart_order) / sum(count(*)) OVER () AS cumulative_share
FROM silver_events
GROUP BY add_to_cart_order
