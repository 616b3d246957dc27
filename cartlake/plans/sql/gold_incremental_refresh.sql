SELECT *
FROM product_metrics JOIN (
    SELECT product_id,
        date_trunc('month', min(ingestion_date))::DATE AS inserted_month,
        date_trunc('month', max(ingestion_date))::DATE AS updated_month
    FROM silver_events
    GROUP BY product_id
) USING (product_id)
