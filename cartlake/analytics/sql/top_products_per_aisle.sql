WITH placed AS (
    SELECT coalesce(aisle_id, -1) AS aisle_id, product_id, product_name, total_product_events
    FROM product_metrics LEFT JOIN products USING (product_id)
)
SELECT aisle_id,
    (row_number() OVER (PARTITION BY aisle_id ORDER BY total_product_events DESC, product_id))::INT AS aisle_rank,
    product_id, product_name, total_product_events,
    total_product_events / sum(total_product_events) OVER (PARTITION BY aisle_id) AS aisle_share
FROM placed
QUALIFY aisle_rank <= 5
