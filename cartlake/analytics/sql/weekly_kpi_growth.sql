WITH weeks AS (
    SELECT ingestion_date - dayofweek(ingestion_date)::INT AS week_start,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT user_id) AS unique_customers,
        count(*) AS total_products,
        total_products * 24.99::DOUBLE AS estimated_revenue,
        estimated_revenue / total_orders AS avg_order_value
    FROM silver_events
    GROUP BY week_start
)
SELECT this.*,
    this.total_orders / previous.total_orders - 1 AS orders_growth,
    this.unique_customers / previous.unique_customers - 1 AS customers_growth,
    this.estimated_revenue / previous.estimated_revenue - 1 AS revenue_growth,
    this.avg_order_value / previous.avg_order_value - 1 AS order_value_growth
FROM weeks AS this LEFT JOIN weeks AS previous ON previous.week_start = this.week_start - 7
