SELECT order_id, product_id, add_to_cart_order,
    count(*) AS copies,
    count(DISTINCT (user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, reordered))
        AS versions,
    count(*) FILTER (failed_fields = '') AS valid_copies,
    concat_ws(',',
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [order_number]) > 1 THEN 'order_number' END,
        CASE WHEN count(DISTINCT [order_dow]) > 1 THEN 'order_dow' END,
        CASE WHEN count(DISTINCT [order_hour_of_day]) > 1 THEN 'order_hour_of_day' END,
        CASE WHEN count(DISTINCT [days_since_prior_order]) > 1 THEN 'days_since_prior_order' END,
        CASE WHEN count(DISTINCT [reordered]) > 1 THEN 'reordered' END
    ) AS differing_fields,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested
FROM checked_bronze
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order IS NOT NULL
GROUP BY order_id, product_id, add_to_cart_order
HAVING versions > 1
