SELECT count(*) / 86400 AS products_per_second,
    count(*) / 1440 AS products_per_minute,
    count(*) / 24 AS products_per_hour,
    count(*) AS products_per_day
FROM silver_events
