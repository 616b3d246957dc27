-- Each step lists the baskets of the frequent sets that are one product larger.
WITH RECURSIVE items AS MATERIALIZED (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders,
        (SELECT count(DISTINCT order_id) FROM silver_events) AS baskets
    FROM silver_events
    GROUP BY order_id, product_id
), occurrences AS (
    SELECT order_id, [product_id] AS product_ids, orders AS order_count, baskets
    FROM items
    UNION ALL
    SELECT s.order_id, list_append(s.product_ids, product_id),
        count(*) OVER (PARTITION BY s.product_ids, product_id), s.baskets
    FROM occurrences AS s JOIN items ON items.order_id = s.order_id AND product_id > s.product_ids[-1]
    WHERE least(s.order_count, orders) >= greatest(10, s.baskets / 1000)
)
SELECT DISTINCT product_ids, len(product_ids)::INT AS item_count, order_count, order_count / baskets AS support
FROM occurrences
WHERE order_count >= greatest(10, baskets / 1000)
