-- Without schema_text and sample_rows, since any five rows will do.
WITH layers AS (
    SELECT 'BRONZE' AS layer, count(*) AS row_count, 10 AS column_count FROM bronze_orders
    UNION ALL SELECT 'SILVER', count(*), 11 FROM silver_events
    UNION ALL SELECT 'GOLD - PRODUCT', count(*), 6 FROM product_metrics
    UNION ALL SELECT 'GOLD - CUSTOMER', count(*), 6 FROM customer_metrics
    UNION ALL SELECT 'GOLD - HOURLY', count(*), 6 FROM hourly_metrics
)
SELECT *, least(row_count, 5)::INT AS sample_count FROM layers
