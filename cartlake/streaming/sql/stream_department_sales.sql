WITH sales AS (
    SELECT sent_utc::DATE AS sales_date, coalesce(department_id, -1) AS department_id,
        count(*) AS total_products, sum(reordered)::BIGINT AS total_reorders
    FROM kept_messages LEFT JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT sales_date, department_id, department, total_products, total_reorders,
    total_products * 24.99::DOUBLE AS estimated_revenue
FROM sales LEFT JOIN departments USING (department_id)
