SELECT product_id, 'Product ' || product_id AS product_name, * EXCLUDE (product_id),
    total_product_events * 24.99::DOUBLE AS estimated_revenue
FROM product_metrics
