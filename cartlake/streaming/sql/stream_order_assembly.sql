WITH pauses AS (
    SELECT *, sent_utc > lag(sent_utc) OVER (PARTITION BY order_id ORDER BY sent_utc) + INTERVAL 30 MINUTE AS paused
    FROM message_events
    WHERE failed_fields = ''
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY order_id ORDER BY sent_utc) AS burst FROM pauses
), bursts AS (
    SELECT order_id, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen, min(user_id) AS user_id,
        count(*) AS messages, list_sort(list(DISTINCT [add_to_cart_order, product_id])) AS lines
    FROM numbered
    GROUP BY order_id, burst
)
SELECT * EXCLUDE (lines), len(lines) AS line_count, list_transform(lines, lambda line: line[2]) AS product_ids
FROM bursts
