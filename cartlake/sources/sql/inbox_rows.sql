-- One row per data line of a finished CSV file, with every event field that its header names.
WITH records AS (
    SELECT file_path, folder, lines[1] AS header, unnest(lines[2:]) AS cells
    FROM inbox_cells
    WHERE ends_with(file_path, '.csv')
), picked AS (
    SELECT file_path, folder,
        list_transform(
            ['order_id', 'user_id', 'product_id', 'order_number', 'order_dow', 'order_hour_of_day',
                'add_to_cart_order', 'reordered'],
            lambda name: regexp_extract(cells[list_position(header, name)], '^ *(-?\d+)(\.0)? *$', 1)
        ) AS whole,
        TRY_CAST(
            regexp_extract(cells[list_position(header, 'days_since_prior_order')], '^ *([-+.\deE]+) *$', 1)
            AS DOUBLE
        ) AS gap
    FROM records
)
SELECT file_path, folder,
    TRY_CAST(whole[1] AS BIGINT) AS order_id,
    TRY_CAST(whole[2] AS BIGINT) AS user_id,
    TRY_CAST(whole[3] AS BIGINT) AS product_id,
    TRY_CAST(whole[4] AS INT) AS order_number,
    TRY_CAST(whole[5] AS INT) AS order_dow,
    TRY_CAST(whole[6] AS INT) AS order_hour_of_day,
    CASE WHEN isfinite(gap) THEN gap END AS days_since_prior_order,
    TRY_CAST(whole[7] AS INT) AS add_to_cart_order,
    TRY_CAST(whole[8] AS INT) AS reordered
FROM picked
