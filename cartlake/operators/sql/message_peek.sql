SELECT msg_partition, msg_offset,
    nullif(TRY(decode(msg_key)), '') AS key_text,
    TRY(decode(msg_value)) AS value_text
FROM order_messages
ORDER BY msg_partition, msg_offset
LIMIT 10
