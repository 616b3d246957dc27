WITH channels AS (
    SELECT order_id, any_value(lower(trim(sales_channel))) AS channel
    FROM source_orders
    WHERE trim(sales_channel) <> ''
    GROUP BY order_id
    HAVING count(DISTINCT lower(trim(sales_channel))) = 1
)
SELECT coalesce(channel, 'unknown') AS sales_channel,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    (200 * total_products + total_orders) // (2 * total_orders) / 100 AS avg_cart_size,
    (20000 * total_reorders + total_products) // (2 * total_products) / 10000 AS reorder_rate,
    total_products * 24.99::DOUBLE AS estimated_revenue
FROM silver_events LEFT JOIN channels USING (order_id)
GROUP BY sales_channel
