-- The earliest sent copy of each event in the topic, if that copy is valid.
SELECT *
FROM message_events
QUALIFY failed_fields = '' AND 1 = row_number() OVER (
    PARTITION BY order_id, product_id, add_to_cart_order ORDER BY msg_timestamp, msg_partition, msg_offset
)
