-- Without the dimensions' keys, whose choice is free.
SELECT order_id, product_id, add_to_cart_order, user_id, order_hour_of_day, reordered,
    ingestion_date AS sales_date,
    ingestion_date - dayofweek(ingestion_date)::INTEGER AS week_start,
    min(ingestion_date) OVER (PARTITION BY user_id) AS first_sales_date,
    products.product_id IS NOT NULL AS in_catalog,
    product_name, aisle, department
FROM silver_events
LEFT JOIN products USING (product_id)
LEFT JOIN aisles USING (aisle_id)
LEFT JOIN departments USING (department_id)
