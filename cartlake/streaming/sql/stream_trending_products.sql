WITH sales AS (
    SELECT sent_utc::DATE AS sales_date, product_id, count(*) AS events FROM kept_messages GROUP BY ALL
)
SELECT today.sales_date,
    (row_number() OVER (PARTITION BY today.sales_date ORDER BY today.events DESC, today.product_id))::INT
        AS sales_rank,
    today.product_id,
    today.events AS total_product_events,
    coalesce(yesterday.events, 0) AS previous_day_events
FROM sales AS today
LEFT JOIN sales AS yesterday
    ON yesterday.product_id = today.product_id AND yesterday.sales_date = today.sales_date - 1
QUALIFY sales_rank <= 5
