"""Product families: connected components of the graph of strong co-purchase links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.mining.pairs import Baskets, find_pairs_by_customer_support
from cartlake.operators.graph import connected_components
from cartlake.operators.skew import join_aggregate
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize


def find_product_families(
    silver: DataFrame, min_customers: int = 3, one_in: int = 20
) -> DataFrame:
    """Return each product with its family id (the lowest member id), family size and number of direct links.

    Two products are linked if at least `min_customers` customers bought both in one basket, and the Jaccard
    similarity of their basket sets is at least 1 / `one_in`.
    """
    baskets = Baskets(silver, ["user_id", "order_id"])
    with limit_task_size(silver.sparkSession, baskets.items.count()):
        products = baskets.product_counts()
        union_size = F.col("orders_a") + F.col("orders_b") - F.col("pair_orders")
        pairs = find_pairs_by_customer_support(baskets, min_customers, max_ratio=one_in)
        links = materialize(
            pairs.filter(F.col("pair_orders") * one_in >= union_size).select(
                "product_a", "product_b"
            )
        )

    link_counts = (
        links.select(F.explode(F.array(*links.columns)).alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    members = (
        products.join(
            connected_components(links).toDF("product_id", "root"), "product_id", "left"
        )
        .join(link_counts, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("root", "product_id").alias("family_id"),
            F.coalesce("count", F.lit(0)).alias("link_count"),
        )
    )
    sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return join_aggregate(members, sizes, ["family_id"]).select(
        "product_id", "family_id", "family_size", "link_count"
    )
