"""Frequent itemsets of any size, and the association rules derived from them.

Itemsets grow by one product per pass, in ascending order of product frequency, since few products are both more
frequent than a given one and often bought with it. Each row is one occurrence of an itemset in a basket, and lists
the products in that basket that can still extend it. No rows are generated or shuffled for products not in the basket.

MLlib's FP-growth is not used because it serializes its trees recursively, and so a single very long
basket overflows an executor's stack.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.mining.pairs import Baskets, find_frequent_pairs
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize, release


def mine_frequent_itemsets(
    baskets: Baskets, at_least: int = 10, one_in: int = 1000
) -> DataFrame:
    """Return all itemsets with a minimum basket count of `at_least` and a minimum support of 1 / `one_in`."""
    with limit_task_size(baskets.items.sparkSession, baskets.items.count()):
        levels = _mine_itemsets_by_size(baskets, baskets.threshold(at_least, one_in))
    return reduce(DataFrame.union, levels).select(
        F.sort_array("product_ids").alias("product_ids"),
        F.size("product_ids").alias("item_count"),
        "order_count",
        F.try_divide("order_count", F.lit(baskets.count)).alias("support"),
    )


def _mine_itemsets_by_size(baskets: Baskets, min_orders: int) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets per size, with `product_ids` (rarest first) and `order_count`."""
    products = baskets.product_counts(min_orders)
    a_is_rarer = F.col("orders_a") <= F.col("orders_b")
    ordered_pair = F.when(a_is_rarer, F.array("product_a", "product_b")).otherwise(
        F.array("product_b", "product_a")
    )
    columns = ("product_ids", "order_count")
    levels = [
        products.select(F.array("product_id"), "orders").toDF(*columns),
        materialize(
            find_frequent_pairs(baskets, products, min_orders)
            .select(ordered_pair, "pair_orders")
            .toDF(*columns)
        ),
    ]

    pairs = levels[1].select(
        F.col("product_ids")[0].alias("last"),
        F.col("product_ids")[1].alias("product_id"),
    )
    paired_products = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("product_id")
    ).distinct()
    transactions = baskets.items.join(
        materialize(paired_products), "product_id", "left_semi"
    ).groupBy(baskets.key)
    transactions = transactions.agg(F.collect_list("product_id").alias("rest")).filter(
        F.size("rest") > 2
    )
    singletons = transactions.select(
        F.explode("rest").alias("first"), "rest"
    ).withColumn("product_ids", F.array("first"))
    occurrences = _extend_occurrences(
        singletons, pairs.select(F.array("last").alias("product_ids"), "product_id")
    )
    to_release = []
    while not (
        candidates := materialize(_generate_candidates(levels[-1], pairs))
    ).isEmpty():
        occurrences = materialize(_extend_occurrences(occurrences, candidates))
        release(candidates, *to_release)
        to_release = [occurrences]
        itemset_counts = occurrences.groupBy("product_ids").count().toDF(*columns)
        levels.append(
            materialize(itemset_counts.filter(F.col("order_count") >= min_orders))
        )
    release(candidates, *to_release)
    return levels


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each frequent itemset with every `product_id` that could extend it.

    The product must form a frequent pair with the last item, and replacing that item with it must give a frequent itemset.
    """
    prefixes = itemsets.select("product_ids")
    extensions = prefixes.withColumn("last", F.element_at("product_ids", -1)).join(
        pairs, "last"
    )
    sibling = F.array_append(
        F.array_remove("product_ids", F.col("last")), F.col("product_id")
    )
    candidates = extensions.withColumn("sibling", sibling).join(
        prefixes.toDF("sibling"), "sibling", "left_semi"
    )
    return candidates.select("product_ids", "product_id")


def _extend_occurrences(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extend each itemset occurrence, emitting one row per candidate product in the `rest` of its basket.

    A product that cannot extend an itemset cannot extend its supersets, so `rest` is pruned to those candidates.
    """
    extensions = candidates.groupBy("product_ids").agg(
        F.collect_list("product_id").alias("followers")
    )
    matched = occurrences.filter(F.size("rest") > 1).join(extensions, "product_ids")
    matched = matched.withColumn(
        "rest", F.array_intersect("rest", "followers")
    ).withColumn("next", F.explode("rest"))
    return matched.select(
        F.array_append("product_ids", F.col("next")).alias("product_ids"), "rest"
    )


def generate_association_rules(
    itemsets: DataFrame, basket_count: int, min_confidence: float = 0.25
) -> DataFrame:
    """Return the single-consequent association rules that meet `min_confidence`, with confidence and lift."""
    counts = itemsets.select("product_ids", "order_count")
    singletons = counts.filter(F.size("product_ids") == 1).select(
        F.col("product_ids")[0], "order_count"
    )
    confidence = F.col("order_count") / F.col("antecedent_orders")
    return (
        counts.filter(F.size("product_ids") > 1)
        .withColumn("consequent_id", F.explode("product_ids"))
        .withColumn(
            "antecedent_ids", F.array_remove("product_ids", F.col("consequent_id"))
        )
        .join(counts.toDF("antecedent_ids", "antecedent_orders"), "antecedent_ids")
        .filter(confidence >= min_confidence)
        .join(singletons.toDF("consequent_id", "consequent_orders"), "consequent_id")
        .select(
            "antecedent_ids",
            "consequent_id",
            "order_count",
            confidence.alias("confidence"),
            (confidence * basket_count / F.col("consequent_orders")).alias("lift"),
        )
    )
