SELECT (row_number() OVER (ORDER BY total_products DESC, user_id))::INT AS sales_rank,
    user_id, 'Customer ' || user_id AS customer_name, * EXCLUDE (user_id)
FROM customer_metrics
QUALIFY sales_rank <= 25
