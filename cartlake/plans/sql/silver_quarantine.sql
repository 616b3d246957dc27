SELECT * EXCLUDE (copy_number, failed_fields, ingestion_date),
    CASE
        WHEN failed_fields <> '' THEN 'invalid'
        WHEN first_value(failed_fields) OVER copies = '' THEN 'duplicate'
        ELSE 'displaced'
    END AS reason,
    failed_fields
FROM checked_bronze
WINDOW copies AS (PARTITION BY order_id, product_id, add_to_cart_order ORDER BY copy_number)
QUALIFY copy_number > 1 OR failed_fields <> ''
