SELECT printf('$%,d', round_even(estimated_revenue, 0)::BIGINT) AS total_revenue,
    printf('%,d', kpis.total_orders) AS total_orders,
    printf('%,d', kpis.total_products) AS total_products,
    printf('%,d', kpis.unique_customers) AS unique_customers,
    printf('$%,d', round_even(kpis.avg_order_value, 0)::BIGINT) AS avg_order_value,
    printf('%.2f', kpis.total_products / 86400) AS products_per_second,
    printf('%,d', round_even(kpis.total_products / 1440, 0)::BIGINT) AS products_per_minute,
    printf('%,d', round_even(kpis.total_products / 24, 0)::BIGINT) AS products_per_hour,
    printf('%,d', bronze_record_count) AS bronze_rows,
    printf('%,d', silver_record_count) AS silver_rows,
    printf('%,d', duplicate_record_count) AS duplicates,
    printf('%,d', quality.null_records) AS null_records,
    printf('%.2f%%', valid_rate * 100) AS quality_score
FROM executive_kpis AS kpis POSITIONAL JOIN quality_score AS quality
