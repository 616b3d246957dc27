SELECT coalesce(sales.order_dow, -1) AS order_dow,
    coalesce(sales.order_hour_of_day, -1) AS order_hour_of_day,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    (20000 * total_reorders + total_products) // (2 * total_products) / 10000 AS reorder_rate
FROM silver_events AS sales
GROUP BY CUBE (sales.order_dow, sales.order_hour_of_day)
HAVING count(*) > 0
