WITH declared AS (
    SELECT *, lines[1] AS header,
        first_value(file_path) OVER (PARTITION BY folder, file_text ORDER BY modified_at, file_path) AS original,
        CASE
            WHEN NOT ends_with(file_path, '.csv') THEN NULL
            WHEN folder = 'order_lines' THEN ['order_id', 'product_id', 'add_to_cart_order', 'reordered']
            WHEN folder = 'orders' THEN
                ['order_id', 'user_id', 'order_number', 'order_dow', 'order_hour_of_day', 'days_since_prior_order']
        END AS expected
    FROM inbox_cells
)
SELECT file_path,
    CASE
        WHEN expected IS NULL THEN 'ignored'
        WHEN len(lines) < 2 THEN 'empty'
        WHEN file_path <> original THEN 'resent'
        ELSE 'loaded'
    END AS status,
    CASE WHEN expected IS NOT NULL THEN len(lines[2:])::INT END AS data_lines,
    CASE WHEN header IS NOT NULL THEN
        array_to_string(list_filter(expected, lambda name: name NOT IN header), ',')
    END AS missing_columns,
    CASE WHEN expected IS NOT NULL THEN
        array_to_string(list_sort(list_distinct(list_filter(header, lambda name: name NOT IN expected))), ',')
    END AS extra_columns,
    CASE WHEN status = 'resent' THEN original END AS copy_of
FROM declared
