"""Exact co-purchase counts for frequent product pairs, for baskets of any size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.sizing import ROWS_PER_TASK, limit_task_size, task_count
from cartlake.workspace import materialize

# Baskets with more than this many frequent products are treated as large.
TILE_SIZE = 256

# Bounds the per-product list of baskets that are deferred, i.e. counted only after candidate generation.
MAX_SET_ASIDE = 64

# A product in more baskets than this is a hot key, and its pairs are counted across many tasks.
HOT_PRODUCT = ROWS_PER_TASK


class Baskets:
    """The distinct products of each basket, materialized as `items` with the `key` columns and a `product_id`."""

    def __init__(self, silver: DataFrame, key: Sequence[str] = ("order_id",)):
        self.key = list(key)
        with limit_task_size(silver.sparkSession):
            self.items = materialize(silver.select(*key, "product_id").distinct())

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.items.select(self.key).distinct().count()

    def threshold(self, at_least: int, one_in: int) -> int:
        """Return the minimum support count: the larger of `at_least` and 1 / `one_in` of all baskets, rounded up."""
        return max(at_least, -(-self.count // one_in))

    def product_counts(self, min_orders: int = 1) -> DataFrame:
        """Return the products in at least `min_orders` baskets, with their basket count as `orders`."""
        counts = self.items.groupBy("product_id").agg(F.count("*").alias("orders"))
        return materialize(counts.filter(F.col("orders") >= min_orders))


def find_frequent_pairs(
    baskets: Baskets, products: DataFrame, min_orders: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs that co-occur in at least `min_orders` baskets, with basket counts per product and per pair.

    `products` holds the per-product counts. Three optimizations reduce candidates and skew without losing any pair:

    * Infrequent products are pruned first.
    * The largest baskets, fewer than `min_orders` of them, skip candidate generation. A frequent pair must also
      occur in another basket, so these deferred baskets only add to the counts of existing candidates.
    * The remaining large baskets are split into tiles, and the tile pairs are distributed across the cluster.
    """
    key = baskets.key
    products = products.filter(F.col("orders") >= min_orders)
    items = baskets.items.join(products, "product_id", "left_semi")
    large_baskets = materialize(
        items.groupBy(key).count().filter(F.col("count") > tile_size)
    )
    large_count = large_baskets.count()
    deferred_count = min(large_count, min_orders - 1, MAX_SET_ASIDE)
    deferred_baskets = F.broadcast(
        large_baskets.orderBy(F.desc("count"), *key).limit(deferred_count)
    )

    small_basket_items = (
        items.join(large_baskets, key, "left_anti") if large_count else items
    )
    candidates = _pairs_within_tiles(
        small_basket_items.groupBy(key).agg(_collect_sorted_products()), key
    )
    if large_count > deferred_count:
        candidates = candidates.union(
            _generate_tiled_pairs(
                items,
                large_baskets.join(deferred_baskets, key, "left_anti"),
                key,
                tile_size,
            )
        )
    pair_counts = candidates.groupBy("product_a", "product_b").count()

    deferred_by_product = (
        items.join(deferred_baskets, key, "left_semi")
        .groupBy("product_id")
        .agg(F.collect_list(F.struct(key)))
    )
    product_stats = products.join(deferred_by_product, "product_id", "left")
    deferred_orders = F.coalesce(
        F.array_size(F.array_intersect("aside_a", "aside_b")), F.lit(0)
    )
    return (
        pair_counts.filter(F.col("count") >= min_orders - deferred_count)
        .join(product_stats.toDF("product_a", "orders_a", "aside_a"), "product_a")
        .join(product_stats.toDF("product_b", "orders_b", "aside_b"), "product_b")
        .withColumn("pair_orders", F.col("count") + deferred_orders)
        .filter(F.col("pair_orders") >= min_orders)
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
    )


def find_pairs_by_customer_support(
    baskets: Baskets,
    min_customers: int,
    max_ratio: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs bought in one basket by at least `min_customers` customers, with customer and basket counts.

    The basket key must include `user_id`. If `max_ratio` is set, pairs whose products' basket counts differ
    by more than that factor are excluded. The following optimizations do not lose any other pair:

    * Products with too few customers are pruned first.
    * All large baskets of the heaviest customers (fewer than `min_customers` customers) skip candidate
      generation. These deferred baskets only add to the counts of existing candidates.
    * The remaining large baskets are split into tiles, and the tile pairs are distributed across the cluster.

    Pairs are partitioned by their less frequent product. Each product in a basket is shuffled with an adjacency list
    of the more frequent ones, which avoids shuffling one row per pair and gives best sellers the shortest lists.
    """
    key = baskets.key
    count_aggs = F.count("*").alias("orders"), F.count_distinct("user_id").alias(
        "customers"
    )
    frequent_products = (
        baskets.items.groupBy("product_id")
        .agg(*count_aggs)
        .filter(F.col("customers") >= min_customers)
    )
    sorted_products = materialize(frequent_products.drop("customers")).orderBy(
        "orders", "product_id"
    )
    products = materialize(
        sorted_products.withColumn("rank", F.monotonically_increasing_id())
    )
    # Use the frequency rank as the product id until the pairs are counted.
    items = baskets.items.join(products, "product_id").select(
        *key, F.col("rank").alias("product_id")
    )

    large_baskets = items.groupBy(key).count().filter(F.col("count") > tile_size)
    large_baskets = materialize(
        large_baskets.withColumn("basket", F.monotonically_increasing_id())
    )
    cost_by_user = (
        large_baskets.groupBy("user_id")
        .agg(F.sum(F.pow("count", 2)).alias("work"))
        .orderBy(F.desc("work"), "user_id")
    )
    heavy_users = [
        row.user_id for row in cost_by_user.take(min(min_customers - 1, MAX_SET_ASIDE))
    ]
    heavy_user_filters = [F.col("user_id") == user_id for user_id in heavy_users]
    is_deferred = F.col("user_id").isin(heavy_users)

    small_baskets = (
        items.join(large_baskets, key, "left_anti")
        .groupBy(key)
        .agg(_collect_sorted_products())
    )
    small_baskets = materialize(
        small_baskets.filter(F.size("products") > 1).select("user_id", "products")
    )
    adjacency_lists = _explode_with_successors(small_baskets, ["user_id"])
    tiled_baskets = large_baskets.filter(~is_deferred)
    if not tiled_baskets.isEmpty():
        tiled_pairs = _generate_tiled_pairs(items, tiled_baskets, key, tile_size)
        adjacency_lists = adjacency_lists.union(
            tiled_pairs.select("user_id", "product_a", F.array("product_b"))
        )
    basket_sizes = small_baskets.select(F.size("products").alias("count")).union(
        tiled_baskets.select("count")
    )
    num_partitions = task_count(
        items.sparkSession,
        basket_sizes.agg(F.sum(F.pow("count", 2) / 2)).first()[0] or 0,
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        seen_flags = (
            F.max(is_user).alias(f"seen{index}")
            for index, is_user in enumerate(heavy_user_filters)
        )
        pairs = df.select(
            "user_id", "product_a", F.explode_outer("later").alias("product_b")
        )
        return pairs.groupBy("product_a", "product_b").agg(*count_aggs, *seen_flags)

    min_hot_rank = (
        products.filter(F.col("orders") > HOT_PRODUCT).agg(F.min("rank")).first()[0]
    )
    is_hot = (
        F.lit(False) if min_hot_rank is None else F.col("product_a") >= min_hot_rank
    )
    pair_counts = count_pairs(
        adjacency_lists.filter(~is_hot).repartition(num_partitions, "product_a")
    )
    if min_hot_rank is not None:
        pair_counts = pair_counts.union(count_pairs(adjacency_lists.filter(is_hot)))

    basket_lists = (
        F.collect_list(F.when(is_user, F.col("basket")))
        for is_user in heavy_user_filters
    )
    deferred_by_product = items.join(large_baskets.filter(is_deferred), key).groupBy(
        F.col("product_id").alias("rank")
    )
    if heavy_users:
        products = materialize(
            products.join(
                deferred_by_product.agg(F.array(*basket_lists).alias("aside")),
                "rank",
                "left",
            )
        )
    pair_orders = F.col("pair.orders")
    customers = F.col("customers")
    for index in range(len(heavy_users)):
        deferred_orders = F.coalesce(
            F.array_size(
                F.array_intersect(F.col("a.aside")[index], F.col("b.aside")[index])
            ),
            F.lit(0),
        )
        pair_orders += deferred_orders
        customers += ((deferred_orders > 0) & ~F.col(f"seen{index}")).cast("long")

    def select_by_id_order(column: str, if_lower: str, if_higher: str) -> Column:
        return F.expr(
            f"if(a.product_id < b.product_id, {if_lower}.{column}, {if_higher}.{column})"
        )

    pair_stats = (
        pair_counts.filter(F.col("customers") >= min_customers - len(heavy_users))
        .alias("pair")
        .join(products.withColumnRenamed("rank", "product_a").alias("a"), "product_a")
        .join(products.withColumnRenamed("rank", "product_b").alias("b"), "product_b")
        .filter(
            F.col("b.orders") <= max_ratio * F.col("a.orders")
            if max_ratio
            else F.lit(True)
        )
        .select(
            select_by_id_order("product_id", "a", "b").alias("product_a"),
            select_by_id_order("product_id", "b", "a").alias("product_b"),
            select_by_id_order("orders", "a", "b").alias("orders_a"),
            select_by_id_order("orders", "b", "a").alias("orders_b"),
            pair_orders.alias("pair_orders"),
            customers.alias("customers"),
        )
    )
    return pair_stats.filter(F.col("customers") >= min_customers)


def _collect_sorted_products() -> Column:
    return F.sort_array(F.collect_list("product_id")).alias("products")


def _generate_tiled_pairs(
    items: DataFrame, large_baskets: DataFrame, key: list[str], tile_size: int
) -> DataFrame:
    tiled_items = items.join(
        large_baskets.withColumn("tiles", F.ceil(F.col("count") / tile_size)), key
    )
    tiles = tiled_items.groupBy(
        *key, "tiles", F.pmod(F.xxhash64("product_id"), "tiles").alias("tile")
    ).agg(_collect_sorted_products())
    return _pairs_within_tiles(tiles, key).union(_pairs_between_tiles(tiles, key))


def _explode_with_successors(tiles: DataFrame, key: list[str]) -> DataFrame:
    """Emit each product in an array except the last as `product_a`, with its successors in `later`."""
    exploded = tiles.select(
        *key, "products", F.posexplode("products").alias("index", "product_a")
    )
    successors = F.slice("products", F.col("index") + 2, F.size("products"))
    return exploded.filter(F.col("index") + 1 < F.size("products")).select(
        *key, "product_a", successors.alias("later")
    )


def _pairs_within_tiles(tiles: DataFrame, key: list[str]) -> DataFrame:
    return _explode_with_successors(tiles, key).select(
        *key, "product_a", F.explode_outer("later").alias("product_b")
    )


def _pairs_between_tiles(tiles: DataFrame, key: list[str]) -> DataFrame:
    later_tile = F.explode(F.sequence(F.col("tile") + 1, F.col("tiles") - 1)).alias(
        "tile"
    )
    # Tile pairs are small but expensive to expand, so Spark must not size this shuffle by bytes.
    num_partitions = tiles.sparkSession.sparkContext.defaultParallelism
    return (
        tiles.filter("tile + 1 < tiles")
        .select(*key, later_tile, F.col("products").alias("others"))
        .join(tiles, [*key, "tile"])
        .repartition(num_partitions, *key, "tile", "others")
        .select(*key, F.explode("products").alias("one"), "others")
        .select(*key, "one", F.explode("others").alias("other"))
        .select(*key, F.least("one", "other"), F.greatest("one", "other"))
    )


def compute_pair_affinity(
    silver: DataFrame, at_least: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Compute confidence and lift for pairs in `at_least` orders or more, with a minimum support of 1 / `one_in`."""
    baskets = Baskets(silver)
    min_orders = baskets.threshold(at_least, one_in)
    pair_orders = F.col("pair_orders").cast("double")
    return find_frequent_pairs(
        baskets, baskets.product_counts(min_orders), min_orders
    ).withColumns(
        {
            "confidence_a_to_b": pair_orders / F.col("orders_a"),
            "confidence_b_to_a": pair_orders / F.col("orders_b"),
            "lift": pair_orders
            * baskets.count
            / (F.col("orders_a").cast("double") * F.col("orders_b")),
        }
    )
