-- Ratios are rounded half up in whole numbers, here and elsewhere, since round() on a double misses ties.
SELECT product_id,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS unique_users,
    sum(reordered)::BIGINT AS total_reorders,
    count(*) AS total_product_events,
    (20000 * total_reorders + count(*)) // (2 * count(*)) / 10000 AS reorder_rate
FROM silver_events
GROUP BY product_id
