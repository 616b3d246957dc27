WITH texts AS (
    SELECT msg_partition, msg_offset, TRY(decode(msg_value)::JSON) AS body
    FROM message_events
    WHERE failed_fields <> ''
), members AS (
    SELECT msg_partition, msg_offset, lower(member.key) AS name, any_value(member.value ->> '$') AS written
    FROM texts, LATERAL json_each(if(json_array_length(body) = 1, body -> '$[0]', body)) AS member
    GROUP BY msg_partition, msg_offset, name
    HAVING count(member.key) = 1
), objects AS (
    SELECT msg_partition, msg_offset,
        map(list(name), list(regexp_extract(written, '^ *(-?\d+)(\.0)? *$', 1))) AS whole,
        map(list(name), list(written)) AS raw
    FROM members
    GROUP BY msg_partition, msg_offset
)
SELECT msg_partition, msg_offset,
    TRY_CAST(whole['order_id'] AS BIGINT) AS order_id,
    TRY_CAST(whole['user_id'] AS BIGINT) AS user_id,
    TRY_CAST(whole['product_id'] AS BIGINT) AS product_id,
    TRY_CAST(whole['order_number'] AS INT) AS order_number,
    TRY_CAST(whole['order_dow'] AS INT) AS order_dow,
    TRY_CAST(whole['order_hour_of_day'] AS INT) AS order_hour_of_day,
    TRY_CAST(regexp_extract(raw['days_since_prior_order'], '^[-+.\deE ]+$') AS DOUBLE) AS days_since_prior_order,
    TRY_CAST(whole['add_to_cart_order'] AS INT) AS add_to_cart_order,
    CASE raw['reordered'] WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE TRY_CAST(whole['reordered'] AS INT) END
        AS reordered
FROM objects
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND order_number > 0
    AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23 AND add_to_cart_order > 0
    AND reordered IN (0, 1)
