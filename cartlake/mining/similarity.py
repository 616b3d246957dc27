"""Customer similarity by products purchased: MinHash LSH generates candidate pairs, and exact Jaccard verifies them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.masks import bitmask_aggregates, missing_count_lower_bound
from cartlake.operators.skew import join_aggregate
from cartlake.sizing import limit_task_size, task_count
from cartlake.workspace import materialize, release

# Product sets are stored in blocks of 2 ** 15 consecutive product ids to bound the row size.
_BLOCK_BITS = 15

CUSTOMERS_PER_TILE = 1000

_MASKS = [f"mask{index}" for index in range(4)]


def band_count(hashes_per_band: int, threshold: float, miss_rate: float) -> int:
    """Return the number of LSH bands that keeps the false negative rate at `threshold` within `miss_rate`."""
    return (
        1
        if threshold >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - threshold**hashes_per_band))
    )


def find_similar_customers(
    silver: DataFrame,
    threshold: float = 0.5,
    min_products: int = 5,
    miss_rate: float = 0.01,
    hashes_per_band: int = 4,
    tile_size: int = CUSTOMERS_PER_TILE,
) -> DataFrame:
    """Return pairs of customers whose product sets have a Jaccard similarity of at least `threshold`.

    Reported values are exact, but a pair is missed with probability up to `miss_rate`. Customers with identical
    product sets are deduplicated to their lowest id for the search, and always match each other.

    Whether a pair is found does not depend on any other customer. Each additional hash per band doubles the
    bands and cuts random collisions, which grow quadratically with the number of customers, about tenfold.
    """
    block = F.shiftright("product_id", _BLOCK_BITS).alias("block")
    spark = silver.sparkSession
    num_bands = band_count(hashes_per_band, threshold, miss_rate)
    with limit_task_size(spark):
        blocks = materialize(
            silver.groupBy("user_id", block).agg(
                F.sort_array(F.collect_set("product_id")).alias("products")
            )
        )
    estimated_rows = blocks.count() * num_bands
    with limit_task_size(spark, estimated_rows):
        members = materialize(_group_identical_product_sets(blocks, min_products))
        representatives = members.filter("user_id = leader").select("user_id", "size")
        product_sets = blocks.join(representatives, "user_id").repartition(
            task_count(spark, estimated_rows), "user_id"
        )
        buckets = materialize(
            _assign_lsh_buckets(product_sets, num_bands, hashes_per_band)
        )
        products = blocks.select("user_id", F.explode("products").alias("product_id"))
        masks = materialize(
            products.groupBy("user_id").agg(
                *bitmask_aggregates(F.xxhash64("product_id"), _MASKS)
            )
        )
        overlaps = _count_shared_products(
            _generate_candidate_pairs(buckets, masks, threshold, tile_size), blocks
        )
        matches = materialize(overlaps.filter(F.col("jaccard") >= threshold))
    release(blocks, buckets, masks)

    exact_matches = members.filter("user_id != leader").select(
        "leader", "leader", "size", F.lit(1.0)
    )
    membership = members.select("leader", "user_id")
    return (
        matches.union(exact_matches.toDF(*matches.columns).distinct())
        .join(membership.toDF("leader_a", "one"), "leader_a")
        .join(membership.toDF("leader_b", "other"), "leader_b")
        .filter("leader_a != leader_b OR one < other")
        .select(
            F.least("one", "other").alias("user_a"),
            F.greatest("one", "other").alias("user_b"),
            "shared_products",
            "jaccard",
        )
    )


def _group_identical_product_sets(blocks: DataFrame, min_products: int) -> DataFrame:
    """Return each customer's product set `size` and `leader`, the lowest user id with the same 128-bit set hash."""
    fingerprints = (
        blocks.groupBy("user_id")
        .agg(
            F.sum(F.size("products")).alias("size"),
            F.bit_xor(F.xxhash64("products")).alias("hash_a"),
            F.bit_xor(F.xxhash64("block", "products")).alias("hash_b"),
        )
        .filter(F.col("size") >= min_products)
    )
    dedup_key = ["size", "hash_a", "hash_b"]
    representatives = fingerprints.groupBy(*dedup_key).agg(
        F.min("user_id").alias("leader")
    )
    return join_aggregate(fingerprints, representatives, dedup_key).select(
        "user_id", "size", "leader"
    )


def _assign_lsh_buckets(
    blocks: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per customer and band, with the hash of the band's MinHash values as `bucket`."""
    minhashes = [
        F.min(F.xxhash64("band", F.lit(index), "product_id"))
        for index in range(hashes_per_band)
    ]
    return (
        blocks.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("product_id", F.explode("products"))
        .groupBy("user_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _generate_candidate_pairs(
    buckets: DataFrame, masks: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return customer pairs that share a bucket and could reach `threshold`. Skewed buckets are salted into tiles.

    Set sizes and bitmasks give an upper bound on the overlap, so the join prunes random collisions without losing matches.
    """
    bucket_sizes = buckets.groupBy("bucket").count().filter("count > 1")
    num_tiles = F.least(
        F.ceil(F.col("count") / tile_size),
        F.lit(buckets.sparkSession.sparkContext.defaultParallelism),
    )
    members = join_aggregate(buckets, bucket_sizes, ["bucket"]).join(masks, "user_id")
    salted = members.select(
        "bucket", F.pmod(F.xxhash64("user_id"), num_tiles), "user_id", "size", *_MASKS
    )
    replicated = members.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
        "user_id",
        "size",
        *_MASKS,
    )
    masks_a, masks_b = ([f"{name}_{side}" for name in _MASKS] for side in "ab")
    total_size = F.col("size_a") + F.col("size_b")
    max_overlap = F.least(
        F.col("size_a") - missing_count_lower_bound(masks_a, masks_b),
        F.col("size_b") - missing_count_lower_bound(masks_b, masks_a),
    )
    # Force a sort-merge join, since only a shuffle join distributes the tiles across the cluster.
    return (
        salted.toDF("bucket", "tile", "leader_a", "size_a", *masks_a)
        .join(
            replicated.toDF("bucket", "tile", "leader_b", "size_b", *masks_b).hint(
                "merge"
            ),
            ["bucket", "tile"],
        )
        .filter("leader_a < leader_b")
        .filter(max_overlap / (total_size - max_overlap) >= threshold)
        .select("leader_a", "leader_b", total_size.alias("both_sizes"))
        .distinct()
    )


def _count_shared_products(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    overlap = F.sum(F.size(F.array_intersect("products_a", "products_b")))
    return (
        candidates.join(blocks.toDF("leader_a", "block", "products_a"), "leader_a")
        .join(blocks.toDF("leader_b", "block", "products_b"), ["leader_b", "block"])
        .groupBy(*candidates.columns)
        .agg(
            overlap.alias("shared_products"),
            (overlap / (F.col("both_sizes") - overlap)).alias("jaccard"),
        )
        .drop("both_sizes")
    )
