SELECT order_hour_of_day, total_products
FROM hourly_metrics
ORDER BY total_products DESC, order_hour_of_day
LIMIT 1
