SELECT user_id,
    (max(max(ingestion_date)) OVER () - max(ingestion_date))::INT AS recency_days,
    count(DISTINCT order_id) AS total_orders,
    count(*) * 24.99::DOUBLE AS estimated_revenue,
    (1 + 5 * (rank() OVER (ORDER BY max(ingestion_date)) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY count(DISTINCT order_id)) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INT AS monetary_score
FROM silver_events
GROUP BY user_id
