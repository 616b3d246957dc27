WITH sides AS (
    SELECT order_id, count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS line_rows
    FROM (SELECT order_id, true AS is_order FROM source_orders UNION ALL SELECT order_id, false FROM source_order_lines)
    GROUP BY order_id
)
SELECT order_id,
    CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN order_rows = 0 THEN 'lines_without_order'
        WHEN line_rows = 0 THEN 'order_without_lines'
        WHEN order_rows > 1 THEN 'repeated_order'
    END AS issue,
    order_rows, line_rows,
    if(order_id IS NULL, 0, order_rows * line_rows) AS joined_events
FROM sides
WHERE issue IS NOT NULL
