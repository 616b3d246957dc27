SELECT 'product_metrics' AS table_name, product_id AS group_id, total_orders, unique_users,
    total_product_events AS total_products, total_reorders, NULL::DOUBLE AS avg_cart_size, reorder_rate
FROM product_metrics
UNION ALL
SELECT 'customer_metrics', user_id, total_orders, NULL, total_products, total_reorders, avg_cart_size, reorder_rate
FROM customer_metrics
UNION ALL
SELECT 'hourly_metrics', order_hour_of_day, total_orders, unique_users, total_products, total_reorders, NULL,
    reorder_rate
FROM hourly_metrics
