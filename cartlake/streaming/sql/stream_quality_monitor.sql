SELECT date_trunc('hour', sent_utc) AS window_start,
    count(*) AS messages,
    count(*) FILTER (failed_fields = '') AS valid_events,
    count(*) - count(order_id) AS null_order_id_count,
    count(*) - count(user_id) AS null_user_id_count,
    count(*) - count(product_id) AS null_product_id_count,
    valid_events / messages AS valid_rate,
    if(valid_events > 0 AND null_order_id_count = 0, 'SUCCESS', 'FAILED') AS quality_status
FROM message_events
GROUP BY window_start
