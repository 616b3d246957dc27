SELECT order_id, o.user_id, l.product_id, o.order_number, o.order_dow, o.order_hour_of_day,
    o.days_since_prior_order, l.add_to_cart_order, l.reordered
FROM inbox_rows AS l JOIN inbox_rows AS o USING (order_id)
WHERE l.folder = 'order_lines' AND o.folder = 'orders'
