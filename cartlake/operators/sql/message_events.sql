-- Every message with its payload if that is a JSON object, its event, and the fields that break their rule.
WITH texts AS (
    SELECT *, TRY(decode(msg_value)) AS value_text FROM order_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(value_text) AND regexp_matches(value_text, '^\s*\{') THEN value_text END AS payload
    FROM texts
), members AS (
    SELECT *,
        list_transform(
            json_extract(payload, ['$.order_id', '$.user_id', '$.product_id', '$.order_number', '$.order_dow',
                '$.order_hour_of_day', '$.add_to_cart_order', '$.reordered'])::VARCHAR[],
            lambda member: regexp_extract(member, '^-?\d+$')
        ) AS whole,
        TRY_CAST(json_extract(payload, '$.days_since_prior_order')::VARCHAR AS DOUBLE) AS gap
    FROM objects
), typed AS (
    SELECT msg_key, msg_value, msg_partition, msg_offset, msg_timestamp, payload,
        TRY_CAST(whole[1] AS BIGINT) AS order_id,
        TRY_CAST(whole[2] AS BIGINT) AS user_id,
        TRY_CAST(whole[3] AS BIGINT) AS product_id,
        TRY_CAST(whole[4] AS INT) AS order_number,
        TRY_CAST(whole[5] AS INT) AS order_dow,
        TRY_CAST(whole[6] AS INT) AS order_hour_of_day,
        CASE WHEN isfinite(gap) THEN gap END AS days_since_prior_order,
        TRY_CAST(whole[7] AS INT) AS add_to_cart_order,
        TRY_CAST(whole[8] AS INT) AS reordered
    FROM members
)
SELECT *,
    concat_ws(',',
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN (order_number > 0) IS NOT TRUE THEN 'order_number' END,
        CASE WHEN (order_dow BETWEEN 0 AND 6) IS NOT TRUE THEN 'order_dow' END,
        CASE WHEN (order_hour_of_day BETWEEN 0 AND 23) IS NOT TRUE THEN 'order_hour_of_day' END,
        CASE WHEN (add_to_cart_order > 0) IS NOT TRUE THEN 'add_to_cart_order' END,
        CASE WHEN (reordered IN (0, 1)) IS NOT TRUE THEN 'reordered' END
    ) AS failed_fields,
    make_timestamp(epoch_us(msg_timestamp)) AS sent_utc
FROM typed
