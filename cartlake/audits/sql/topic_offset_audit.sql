WITH steps AS (
    SELECT *, lag(msg_offset) OVER in_order AS previous_offset, lag(msg_timestamp) OVER in_order AS previous_time
    FROM order_messages
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition,
    count(*) AS messages,
    count(*) / (SELECT count(*) FROM order_messages) AS message_share,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (msg_offset > previous_offset + 1) AS offset_gaps,
    count(*) FILTER (msg_timestamp < previous_time) AS backward_timestamps
FROM steps
GROUP BY msg_partition
