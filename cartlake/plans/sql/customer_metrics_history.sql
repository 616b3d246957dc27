SELECT user_id, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    (200 * count(*) + total_orders) // (2 * total_orders) / 100 AS avg_cart_size,
    (20000 * total_reorders + count(*)) // (2 * count(*)) / 10000 AS reorder_rate
FROM (SELECT DISTINCT user_id, ingestion_date AS valid_from FROM silver_events)
JOIN silver_events USING (user_id)
WHERE ingestion_date <= valid_from
GROUP BY user_id, valid_from
