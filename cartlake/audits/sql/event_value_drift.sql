WITH valid AS (
    SELECT DATE '1970-01-04' + 7 * floor((epoch(msg_timestamp) / 86400 - 3) / 7)::INTEGER AS week_start,
        [product_id, order_dow, order_hour_of_day, add_to_cart_order, reordered] AS watched
    FROM message_events WHERE failed_fields = ''
    UNION ALL
    SELECT NULL, [product_id, order_dow, order_hour_of_day, add_to_cart_order, reordered]
    FROM checked_bronze WHERE failed_fields = ''
), cells AS (
    SELECT week_start AS sent_in, unnest(watched) AS value,
        unnest(['product_id', 'order_dow', 'order_hour_of_day', 'add_to_cart_order', 'reordered']) AS field_name
    FROM valid
), counted AS (
    SELECT week_start, field_name, value, count(sent_in) AS lately, count(*) - count(sent_in) AS formerly,
        sum(lately) OVER one_field AS valid_events, sum(formerly) OVER one_field AS history_events
    FROM (SELECT DISTINCT week_start FROM valid WHERE week_start IS NOT NULL)
    JOIN cells ON coalesce(sent_in, week_start) = week_start
    GROUP BY week_start, field_name, value
    WINDOW one_field AS (PARTITION BY week_start, field_name)
)
SELECT week_start, field_name, valid_events::BIGINT AS valid_events,
    sum(if(formerly = 0, lately, 0))::BIGINT AS unseen_events,
    fsum(abs(lately / valid_events - formerly / history_events)) / 2 AS drift,
    first(value ORDER BY formerly * valid_events - lately * history_events, value) AS rising_value
FROM counted
WHERE history_events > 0
GROUP BY week_start, field_name, valid_events
