SELECT msg_partition, msg_offset, msg_timestamp,
    max(msg_timestamp) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS partition_clock,
    (epoch_us(partition_clock) - epoch_us(msg_timestamp)) // 1000000 AS late_seconds
FROM order_messages
QUALIFY epoch_us(partition_clock) - epoch_us(msg_timestamp) > 600000000
