WITH RECURSIVE items AS (
    SELECT user_id, order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM silver_events
    GROUP BY user_id, order_id, product_id
), links AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS other_id
    FROM items AS a JOIN items AS b USING (user_id, order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(DISTINCT user_id) >= 3 AND 20 * count(*) >= a.baskets + b.baskets - count(*)
), reached AS (
    SELECT product_id, product_id AS origin_id FROM items
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (product_id) WHERE other_id > origin_id
)
SELECT product_id,
    min(origin_id) AS family_id,
    count(*) OVER (PARTITION BY min(origin_id)) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached
GROUP BY product_id
