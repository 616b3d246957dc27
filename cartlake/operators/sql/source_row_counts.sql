SELECT 'orders' AS stage, count(*) AS row_count FROM source_orders
UNION ALL SELECT 'order_lines', count(*) FROM source_order_lines
UNION ALL SELECT 'joined_events', count(*) FROM export_events
UNION ALL SELECT 'bronze', count(*) FROM bronze_orders
UNION ALL SELECT 'silver', count(*) FROM silver_events
