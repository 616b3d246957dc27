SELECT 'product_metrics' AS table_name, 'product_id' AS first_column, 1 AS file_count, 6 AS column_count,
    count(*) AS row_count, coalesce(sum(total_orders), 0)::BIGINT AS control_total
FROM product_metrics
UNION ALL
SELECT 'customer_metrics', 'user_id', 1, 6, count(*), coalesce(sum(total_orders), 0)::BIGINT
FROM customer_metrics
UNION ALL
SELECT 'hourly_metrics', 'order_hour_of_day', 1, 6, count(*), coalesce(sum(total_orders), 0)::BIGINT
FROM hourly_metrics
UNION ALL
SELECT 'quality_metrics', 'metric_name', 1, 6, 6, 2 * bronze_record_count + null_records
FROM quality_score
