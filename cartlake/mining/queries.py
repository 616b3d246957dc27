"""Entry points that run the mining jobs on a data directory (see `cartlake.dataset`)."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.dataset import load_silver, load_silver_by_order
from cartlake.mining import centrality, families, itemsets, pairs, similarity


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs with confidence and lift."""
    return pairs.compute_pair_affinity(load_silver(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products frequently bought in the same order."""
    return itemsets.mine_frequent_itemsets(
        pairs.Baskets(load_silver_by_order(spark, data_dir))
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules that recommend one additional product for a cart."""
    baskets = pairs.Baskets(load_silver_by_order(spark, data_dir))
    return itemsets.generate_association_rules(
        itemsets.mine_frequent_itemsets(baskets), baskets.count
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of strong co-purchase links, for bundles and shelf layout."""
    return families.find_product_families(load_silver_by_order(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the graph of add-to-cart transitions."""
    return centrality.compute_product_centrality(
        centrality.build_cart_graph(load_silver(spark, data_dir))
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customers who buy nearly the same products, such as two accounts in one household."""
    return similarity.find_similar_customers(load_silver_by_order(spark, data_dir))
