SELECT *, total_products * 24.99::DOUBLE AS estimated_revenue
FROM hourly_metrics
