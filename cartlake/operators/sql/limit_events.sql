SELECT *
FROM export_events
ORDER BY order_id, product_id NULLS LAST, add_to_cart_order NULLS LAST, user_id NULLS LAST,
    order_number NULLS LAST, order_dow NULLS LAST, order_hour_of_day NULLS LAST,
    days_since_prior_order NULLS LAST, reordered NULLS LAST
LIMIT 100000
