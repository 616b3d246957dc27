WITH rules AS (
    SELECT list_filter(product_ids, lambda id: id <> consequent_id) AS antecedent_ids, consequent_id, order_count
    FROM (SELECT *, unnest(product_ids) AS consequent_id FROM frequent_itemsets)
)
SELECT rules.*, rules.order_count / antecedent.order_count AS confidence, confidence / consequent.support AS lift
FROM rules
JOIN frequent_itemsets AS antecedent ON antecedent.product_ids = antecedent_ids
JOIN frequent_itemsets AS consequent ON consequent.product_ids = [consequent_id]
WHERE confidence >= 0.25
