SELECT order_id, user_id, product_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
    add_to_cart_order, reordered, msg_timestamp
FROM kept_messages
