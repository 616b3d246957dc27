WITH fields AS (
    SELECT unnest(['order_id', 'user_id', 'product_id', 'order_number', 'order_dow', 'order_hour_of_day',
        'days_since_prior_order', 'add_to_cart_order', 'reordered']) AS field_name
), texts AS (
    SELECT COLUMNS(* EXCLUDE (days_since_prior_order))::VARCHAR,
        (nullif(days_since_prior_order, 'NaN') + 0.0)::VARCHAR AS days_since_prior_order
    FROM checked_bronze
), frequencies AS (
    SELECT field_name, cell::DOUBLE AS value, count(*) AS cells,
        count(*) FILTER (list_contains(string_split(failed_fields, ','), field_name)) AS invalid
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        order_id, user_id, product_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
        add_to_cart_order, reordered
    ))
    GROUP BY field_name, cell
)
SELECT field_name,
    coalesce(sum(cells), 0)::BIGINT AS row_count,
    coalesce(sum(cells) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(invalid), 0)::BIGINT AS invalid_count,
    count(value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value,
    first(value ORDER BY cells DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (value IS NOT NULL), 0) AS top_count
FROM fields LEFT JOIN frequencies USING (field_name)
GROUP BY field_name
