SELECT ingestion_date,
    count(*) AS bronze_record_count,
    count(*) FILTER (copy_number = 1 AND failed_fields = '') AS silver_record_count,
    count(*) FILTER (failed_fields <> '') AS invalid_record_count,
    count(*) FILTER (copy_number > 1 AND failed_fields = '') AS repeated_record_count,
    count(*) - count(order_id) AS null_order_id_count,
    count(*) - count(user_id) AS null_user_id_count,
    count(*) - count(product_id) AS null_product_id_count,
    silver_record_count / bronze_record_count AS valid_rate,
    if(silver_record_count > 0 AND null_order_id_count = 0, 'SUCCESS', 'FAILED') AS quality_status
FROM checked_bronze
GROUP BY ingestion_date
