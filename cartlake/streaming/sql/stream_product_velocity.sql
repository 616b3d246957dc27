SELECT time_bucket(INTERVAL 15 MINUTE, sent_utc) - to_minutes(minutes_back) AS window_start,
    count(*) AS total_products,
    sum(reordered)::BIGINT AS total_reorders,
    total_products / 3600 AS products_per_second,
    total_products * 24.99::DOUBLE AS estimated_revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM kept_messages)
GROUP BY window_start
