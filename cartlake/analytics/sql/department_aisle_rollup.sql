WITH placed AS (
    SELECT sales.*, coalesce(department_id, -1) AS department_id, coalesce(aisle_id, -1) AS aisle_id
    FROM silver_events AS sales LEFT JOIN products USING (product_id)
), totals AS (
    SELECT ['aisle', 'department', NULL, 'total'][grouping(department_id, aisle_id) + 1] AS grain,
        department_id, aisle_id,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT user_id) AS unique_users,
        count(*) AS total_products,
        sum(reordered) AS total_reorders
    FROM placed
    GROUP BY ROLLUP (department_id, aisle_id)
    HAVING count(*) > 0
)
SELECT grain, department_id, department, aisle_id, aisle, total_orders, unique_users, total_products,
    (20000 * total_reorders + total_products) // (2 * total_products) / 10000 AS reorder_rate,
    total_products * 24.99::DOUBLE AS estimated_revenue
FROM totals LEFT JOIN departments USING (department_id) LEFT JOIN aisles USING (aisle_id)
