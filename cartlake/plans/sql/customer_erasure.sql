WITH remaining AS (
    SELECT * FROM checked_bronze ANTI JOIN erasure_requests USING (user_id)
), kept AS (
    SELECT * FROM remaining
    QUALIFY copy_number = min(copy_number) OVER (PARTITION BY order_id, product_id, add_to_cart_order)
        AND failed_fields = ''
)
SELECT table_name, group_id,
    count(DISTINCT order_id) AS total_orders,
    if(table_name != 'customer_metrics', count(DISTINCT user_id), NULL) AS unique_users,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    if(table_name = 'customer_metrics', (200 * count(*) + total_orders) // (2 * total_orders) / 100, NULL)
        AS avg_cart_size,
    (20000 * total_reorders + count(*)) // (2 * count(*)) / 10000 AS reorder_rate,
    (SELECT count(*) FROM remaining) AS bronze_record_count,
    (SELECT count(*) FROM kept) AS silver_record_count
FROM (
    SELECT *, unnest(['product_metrics', 'customer_metrics', 'hourly_metrics']) AS table_name,
        unnest([product_id, user_id, order_hour_of_day]) AS group_id
    FROM kept
)
GROUP BY table_name, group_id
