SELECT count(*) AS bronze_record_count,
    count(*) FILTER (copy_number = 1 AND failed_fields = '') AS silver_record_count,
    bronze_record_count - silver_record_count AS duplicate_record_count,
    count(*) - count(order_id) AS null_order_id_count,
    count(*) - count(user_id) AS null_user_id_count,
    count(*) - count(product_id) AS null_product_id_count,
    null_order_id_count + null_user_id_count + null_product_id_count AS null_records,
    coalesce(silver_record_count / nullif(bronze_record_count, 0), 0) AS valid_rate,
    least(valid_rate, 1) AS valid_rate_capped
FROM checked_bronze
