SELECT count(DISTINCT (order_hour_of_day, order_id)) AS total_orders,
    count(*) AS total_products,
    coalesce(sum(reordered), 0)::BIGINT AS total_reorders,
    count(DISTINCT user_id) AS unique_customers,
    total_products * 24.99::DOUBLE AS estimated_revenue,
    coalesce(estimated_revenue / nullif(total_orders, 0), 0) AS avg_order_value,
    coalesce(total_reorders / nullif(total_products, 0), 0) AS reorder_rate
FROM silver_events
