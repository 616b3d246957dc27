SELECT * EXCLUDE (ingestion_timestamp, ingestion_date), 'bronze' AS origin
FROM silver_events
UNION ALL
SELECT * EXCLUDE (msg_timestamp), 'topic'
FROM stream_silver_upsert ANTI JOIN bronze_orders USING (order_id, product_id, add_to_cart_order)
