WITH ranked AS (
    SELECT product_id, total_product_events,
        row_number() OVER by_sales AS sales_rank,
        sum(total_product_events) OVER by_sales AS so_far,
        sum(total_product_events) OVER () AS total
    FROM product_metrics
    WINDOW by_sales AS (ORDER BY total_product_events DESC, product_id)
)
SELECT product_id, total_product_events, sales_rank, so_far / total AS cumulative_share,
    CASE
        WHEN 100 * (so_far - total_product_events) < 80 * total THEN 'A'
        WHEN 100 * (so_far - total_product_events) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
