WITH versions AS (
    SELECT order_id, product_id, add_to_cart_order,
        list(DISTINCT [user_id, order_number, order_dow, order_hour_of_day, reordered]) AS versions
    FROM export_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_number > 0 AND add_to_cart_order > 0
        AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23 AND reordered IN (0, 1)
    GROUP BY ALL
), arrivals AS (
    SELECT order_id, product_id, add_to_cart_order, count(*) AS copies FROM bronze_orders GROUP BY ALL
)
SELECT order_id, product_id, add_to_cart_order,
    CASE
        WHEN user_id IS NULL THEN 'missing'
        WHEN versions IS NULL THEN 'unexpected'
        WHEN NOT list_contains(versions, [user_id, order_number, order_dow, order_hour_of_day, reordered])
            THEN 'changed'
    END AS status,
    coalesce(len(versions), 0) AS source_versions,
    coalesce(copies, 0) AS bronze_copies
FROM versions AS source
FULL JOIN silver_events USING (order_id, product_id, add_to_cart_order)
LEFT JOIN arrivals USING (order_id, product_id, add_to_cart_order)
WHERE status IS NOT NULL
