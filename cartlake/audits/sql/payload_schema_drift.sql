SELECT member.key AS member_name,
    CASE
        WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen,
    member.key IN ('order_id', 'user_id', 'product_id', 'order_number', 'order_dow', 'order_hour_of_day',
        'days_since_prior_order', 'add_to_cart_order', 'reordered') AS declared
FROM message_events, LATERAL json_each(payload) AS member
GROUP BY member_name, json_type
