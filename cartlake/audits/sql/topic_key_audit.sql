SELECT order_id,
    count(*) AS messages,
    count(DISTINCT msg_partition) AS partition_count,
    count(*) FILTER (msg_key IS NULL OR octet_length(msg_key) = 0) AS missing_keys,
    count(*) FILTER (octet_length(msg_key) > 0 AND msg_key <> encode(order_id::VARCHAR)) AS wrong_keys
FROM message_events
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING partition_count > 1 OR missing_keys > 0 OR wrong_keys > 0
