-- Without created_at, which is the time of the run.
SELECT metric_name, metric_value, 'cartlake' AS job_name, 'bronze_to_silver' AS job_layer, quality_status
FROM (
    SELECT *, if(silver_record_count > 0 AND null_order_id_count = 0, 'SUCCESS', 'FAILED') AS quality_status
    FROM quality_score
) UNPIVOT (metric_value FOR metric_name IN (
    bronze_record_count, silver_record_count, duplicate_record_count,
    null_order_id_count, null_user_id_count, null_product_id_count
))
