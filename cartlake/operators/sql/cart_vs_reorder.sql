SELECT user_id, avg_cart_size, reorder_rate, total_products
FROM customer_metrics
