SELECT order_id,
    first(user_id ORDER BY add_to_cart_order, product_id) AS user_id,
    first(order_number ORDER BY add_to_cart_order, product_id) AS order_number,
    first(order_dow ORDER BY add_to_cart_order, product_id) AS order_dow,
    first(order_hour_of_day ORDER BY add_to_cart_order, product_id) AS order_hour_of_day,
    list(product_id ORDER BY add_to_cart_order, product_id) AS product_ids,
    count(*) AS cart_size,
    sum(reordered)::BIGINT AS total_reorders,
    cart_size * 24.99::DOUBLE AS estimated_value
FROM silver_events
GROUP BY order_id
