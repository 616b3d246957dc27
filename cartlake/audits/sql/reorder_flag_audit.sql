WITH firsts AS (
    SELECT *, min(order_number) OVER (PARTITION BY user_id, product_id) AS first_order_number FROM silver_events
)
SELECT order_id, product_id, add_to_cart_order, user_id, order_number, reordered,
    (order_number > first_order_number)::INT AS expected_reordered, first_order_number
FROM firsts
WHERE reordered <> expected_reordered
