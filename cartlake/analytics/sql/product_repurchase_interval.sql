WITH intervals AS (
    SELECT user_id, product_id,
        ingestion_date - lag(ingestion_date) OVER (PARTITION BY user_id, product_id ORDER BY ingestion_date) AS days
    FROM (SELECT DISTINCT user_id, product_id, ingestion_date FROM silver_events)
)
SELECT product_id,
    count(DISTINCT user_id) AS repeat_customers,
    count(*) AS interval_count,
    avg(days) AS mean_days,
    median(days) AS median_days
FROM intervals
WHERE days IS NOT NULL
GROUP BY product_id
