SELECT
    CASE
        WHEN days_since_prior_order BETWEEN 0 AND 30 THEN floor(days_since_prior_order)::INT
        WHEN days_since_prior_order IS NULL THEN -1
        ELSE -2
    END AS gap_bucket,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_products,
    (200 * total_products + total_orders) // (2 * total_orders) / 100 AS avg_cart_size,
    (20000 * sum(reordered) + total_products) // (2 * total_products) / 10000 AS reorder_rate
FROM silver_events
GROUP BY gap_bucket
