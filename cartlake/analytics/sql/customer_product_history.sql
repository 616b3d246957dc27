WITH pairs AS (
    SELECT user_id, product_id,
        count(DISTINCT order_id) AS product_orders,
        min(order_number) AS first_order_number,
        max(order_number) AS last_order_number,
        avg(add_to_cart_order) AS avg_cart_position
    FROM silver_events
    GROUP BY ALL
)
SELECT pairs.*,
    product_orders / total_orders AS order_share,
    max(last_order_number) OVER (PARTITION BY user_id) - last_order_number AS orders_since_last,
    row_number() OVER (PARTITION BY user_id ORDER BY product_orders DESC, product_id) AS favourite_rank
FROM pairs JOIN customer_metrics USING (user_id)
