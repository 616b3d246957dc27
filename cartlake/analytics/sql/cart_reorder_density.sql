SELECT total_products // total_orders AS cart_size_bin,
    (20 * total_reorders // total_products)::INT AS reorder_bin,
    count(*) AS customers,
    sum(total_products)::BIGINT AS total_products
FROM customer_metrics
GROUP BY cart_size_bin, reorder_bin
