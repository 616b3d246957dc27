WITH copies AS (
    SELECT *, (user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, reordered) AS version
    FROM message_events
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order > 0
), repeats AS (
    SELECT (epoch_us(msg_timestamp) - epoch_us(first_value(msg_timestamp) OVER as_sent)) / 1e6 AS delay,
        version IS DISTINCT FROM first_value(version) OVER as_sent AS differs
    FROM copies
    WINDOW as_sent AS (
        PARTITION BY order_id, product_id, add_to_cart_order ORDER BY msg_timestamp, msg_partition, msg_offset
    )
    QUALIFY row_number() OVER as_sent > 1
)
SELECT
    CASE
        WHEN delay <= 1 THEN 'second'
        WHEN delay <= 60 THEN 'minute'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        WHEN delay <= 604800 THEN 'week'
        ELSE 'later'
    END AS horizon,
    count(*) AS repeats,
    count(*) FILTER (differs) AS differing_repeats,
    max(delay) AS longest_delay_seconds
FROM repeats
GROUP BY horizon
