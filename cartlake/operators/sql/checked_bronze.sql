-- Every bronze row with its place among the copies of its key, and the fields that break their rule.
SELECT *,
    row_number() OVER (
        PARTITION BY order_id, product_id, add_to_cart_order
        ORDER BY ingestion_timestamp, user_id NULLS LAST, order_number NULLS LAST, order_dow NULLS LAST,
            order_hour_of_day NULLS LAST, days_since_prior_order NULLS LAST, reordered NULLS LAST
    ) AS copy_number,
    concat_ws(',',
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN (order_number > 0) IS NOT TRUE THEN 'order_number' END,
        CASE WHEN (order_dow BETWEEN 0 AND 6) IS NOT TRUE THEN 'order_dow' END,
        CASE WHEN (order_hour_of_day BETWEEN 0 AND 23) IS NOT TRUE THEN 'order_hour_of_day' END,
        CASE WHEN (add_to_cart_order > 0) IS NOT TRUE THEN 'add_to_cart_order' END,
        CASE WHEN (reordered IN (0, 1)) IS NOT TRUE THEN 'reordered' END
    ) AS failed_fields,
    make_timestamp(epoch_us(ingestion_timestamp))::DATE AS ingestion_date
FROM bronze_orders
