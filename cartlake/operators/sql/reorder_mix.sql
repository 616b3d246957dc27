SELECT 'Reordered' AS purchase_type, count(*) AS product_count FROM silver_events WHERE reordered = 1
UNION ALL
SELECT 'First-Time', count(*) FROM silver_events WHERE reordered = 0
