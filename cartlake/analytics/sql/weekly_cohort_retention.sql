WITH weekly AS (
    SELECT user_id, ingestion_date - dayofweek(ingestion_date)::INT AS week_start FROM silver_events
), cohorts AS (
    SELECT user_id, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_customers
    FROM weekly
    GROUP BY user_id
)
SELECT cohort_week,
    ((week_start - cohort_week) // 7)::INT AS weeks_since,
    cohort_customers,
    count(DISTINCT user_id) AS active_customers,
    count(*) AS total_products,
    active_customers / cohort_customers AS retention
FROM weekly JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_customers
