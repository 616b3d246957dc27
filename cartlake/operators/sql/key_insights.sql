SELECT unnest([1, 2, 3, 4, 5, 6]) AS insight_number,
    unnest([
        printf('Products are moving at %.2f products per second.', total_products / 86400),
        printf('Products are moving at %,d products per hour.', round_even(total_products / 24, 0)::BIGINT),
        printf('Estimated daily product movement is %,d products.', total_products),
        printf('Peak traffic hour is %d:00.', (SELECT order_hour_of_day FROM peak_hour)),
        printf('Current reorder rate is %.2f%%.', reorder_rate * 100),
        printf('Data quality score is %.2f%%.', (SELECT valid_rate * 100 FROM quality_score))
    ]) AS insight
FROM executive_kpis
WHERE total_products > 0
