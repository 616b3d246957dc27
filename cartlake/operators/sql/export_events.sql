-- Every pair of a cart line and a row of its order.
SELECT order_id, user_id, product_id, order_number, order_dow, order_hour_of_day,
    CASE WHEN isfinite(days_since_prior_order) THEN days_since_prior_order END AS days_since_prior_order,
    add_to_cart_order, reordered
FROM source_order_lines JOIN source_orders USING (order_id)
