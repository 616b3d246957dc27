SELECT product_id, product_name,
    CASE
        WHEN products.product_id IS NULL THEN 'not_in_catalog'
        WHEN departments.department_id IS NULL THEN 'unknown_department'
        WHEN aisles.aisle_id IS NULL THEN 'unknown_aisle'
        WHEN sales.product_id IS NULL THEN 'never_sold'
    END AS issue,
    coalesce(sales.total_product_events, 0) AS total_product_events
FROM products
FULL JOIN product_metrics AS sales USING (product_id)
LEFT JOIN departments ON departments.department_id = products.department_id
LEFT JOIN aisles ON aisles.aisle_id = products.aisle_id
WHERE issue IS NOT NULL
