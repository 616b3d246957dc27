SELECT (row_number() OVER (ORDER BY total_product_events DESC, product_id))::INT AS sales_rank, *
FROM product_revenue
QUALIFY sales_rank <= 25
