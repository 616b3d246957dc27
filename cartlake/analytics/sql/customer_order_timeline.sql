WITH baskets AS (
    SELECT user_id, order_id,
        row_number() OVER (PARTITION BY user_id ORDER BY min(order_number), order_id) AS order_seq,
        min(days_since_prior_order) FILTER (days_since_prior_order BETWEEN 0 AND 30) AS gap_days,
        list(DISTINCT product_id) AS basket
    FROM silver_events
    GROUP BY user_id, order_id
), sequenced AS (
    SELECT *,
        coalesce(sum(gap_days) FILTER (order_seq > 1) OVER in_order, 0) AS elapsed_days,
        lag(basket) OVER in_order AS previous
    FROM baskets
    WINDOW in_order AS (PARTITION BY user_id ORDER BY order_seq)
)
SELECT user_id, order_id, order_seq, gap_days, elapsed_days,
    len(basket) AS distinct_products,
    CASE WHEN order_seq > 1 THEN len(list_intersect(basket, previous)) END AS kept_products,
    len(previous) - kept_products AS dropped_products
FROM sequenced
