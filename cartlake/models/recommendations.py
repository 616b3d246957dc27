"""Item-based recommendations of products that a customer has not purchased yet."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cartlake.mining.pairs import Baskets, find_pairs_by_customer_support
from cartlake.models.holdout import LAST_ORDER, ORDER_KEY, with_order_age
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize, materialize_all, release

# Pseudo-count added to a product's buyer count, so that rarely purchased products do not get inflated affinities.
PRIOR_BUYERS = 5

# Approximate number of preference rows, and of affinity rows, that each scoring task holds in memory.
ROWS_PER_BLOCK = 2_000_000


def recommend_products(
    silver: DataFrame,
    target: int = LAST_ORDER,
    size: int = 10,
    popularity_weight: float = 0.2,
) -> DataFrame:
    """Recommend the top `size` new products per customer, trained on all customers' orders before their `target` order.

    The affinity of two products measures how many more customers had both in one cart than expected by
    chance. A candidate's score is the sum of affinity times customer preference over the customer's
    purchased products, plus `popularity_weight` times the fraction of all customers who buy it. The
    result is the exact top-k over the full catalog.
    """
    lines = silver.groupBy(*ORDER_KEY, "product_id").agg(
        F.max("order_number").alias("order_number")
    )
    with limit_task_size(silver.sparkSession):
        items = materialize(lines)
    with limit_task_size(silver.sparkSession, items.count()):
        baskets = Baskets(
            with_order_age(items).filter(F.col("age") > target), ORDER_KEY
        )
        purchase_counts, customers = materialize_all(
            baskets.items.groupBy("user_id", "product_id").agg(
                F.count("*").alias("times")
            ),
            baskets.items.groupBy("user_id").agg(
                F.count_distinct("order_id").alias("orders")
            ),
        )
        buyer_counts = materialize(
            purchase_counts.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        customer_count = customers.count()
        preferences, affinities = materialize_all(
            purchase_counts.join(customers, "user_id").selectExpr(
                "user_id", "product_id", "times / (orders + 1) AS habit"
            ),
            _compute_product_affinities(baskets, buyer_counts, customer_count),
        )
    release(items, baskets.items, purchase_counts, customers)
    popularity = popularity_weight * F.try_divide("buyers", F.lit(customer_count))
    return select_top_candidates(
        preferences,
        affinities,
        buyer_counts.select("product_id", popularity).toDF("candidate", "appeal"),
        size,
    )


def _compute_product_affinities(
    baskets: Baskets, buyer_counts: DataFrame, customer_count: int
) -> DataFrame:
    """Compute each product's affinity (`tie`) to a `candidate`: above-chance co-purchasers as a fraction of its buyers.

    The chance level is the expected number of customers buying both, plus one standard deviation,
    plus one because a single customer is not evidence of an association.
    """
    directed_pairs = F.stack(
        F.lit(2), "product_a", "product_b", "product_b", "product_a"
    ).alias("product_id", "candidate")
    expected = F.try_divide(
        F.col("buyers").cast("double") * F.col("candidate_buyers"),
        F.lit(customer_count),
    )
    affinity = (F.col("customers") - 1 - expected - F.sqrt(expected)) / (
        F.col("buyers") + PRIOR_BUYERS
    )
    return (
        find_pairs_by_customer_support(baskets, min_customers=2)
        .select("customers", directed_pairs)
        .join(buyer_counts, "product_id")
        .join(buyer_counts.toDF("candidate", "candidate_buyers"), "candidate")
        .select("product_id", "candidate", affinity.alias("tie"))
        .filter("tie > 0")
    )


def select_top_candidates(
    preferences: DataFrame,
    affinities: DataFrame,
    popularity_scores: DataFrame,
    size: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the top `size` candidates that each customer has not purchased, breaking ties by lowest ID.

    A `candidate`'s score is its popularity (`appeal`) plus preference (`habit`) times affinity (`tie`), summed
    over the customer's products. As a join, this sparse matrix product would shuffle one row per multiplication.
    Instead, customers and candidates are partitioned into blocks, and each task multiplies one pair of blocks
    and emits only its top candidates. Skew is bounded: no customer or candidate has more rows than the catalog.
    """
    num_candidate_blocks = (
        affinities.count() + popularity_scores.count()
    ) // rows_per_block + 1
    parallelism = preferences.sparkSession.sparkContext.defaultParallelism
    num_customer_blocks = max(
        preferences.count() // rows_per_block + 1, parallelism // num_candidate_blocks
    )

    def hash_to_block(key: str, num_blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_blocks))

    def replicate_to_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_task(
        df: DataFrame, customer_block: Column, candidate_block: Column
    ) -> GroupedData:
        with_blocks = df.withColumn("down", customer_block).withColumn(
            "across", candidate_block
        )
        task_id = (
            (F.col("down") * num_candidate_blocks + F.col("across"))
            .cast("int")
            .alias("task")
        )
        partitioned = with_blocks.select(*df.columns, task_id).repartitionById(
            num_customer_blocks * num_candidate_blocks, "task"
        )
        return partitioned.groupBy("task")

    def score_block(preference_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        popularity_table = (
            candidate_table.select(["candidate", "appeal"])
            .drop_null()
            .sort_by("candidate")
        )
        affinity_table = (
            candidate_table.select(["product_id", "candidate", "tie"])
            .drop_null()
            .sort_by("product_id")
        )
        candidates, popularity, sources, targets, affinity_values = map(
            np.asarray, popularity_table.columns + affinity_table.columns
        )
        target_indices = np.searchsorted(candidates, targets)
        # Sum in product order so that floating-point rounding does not depend on the block partitioning.
        sorted_preferences = preference_table.sort_by(
            [("user_id", "ascending"), ("product_id", "ascending")]
        )
        users, products, weights = (
            np.asarray(sorted_preferences[name])
            for name in ("user_id", "product_id", "habit")
        )
        starts, ends = (
            np.searchsorted(sources, products, side) for side in ("left", "right")
        )

        recommendations = []
        for user, offset, count in zip(
            *np.unique(users, return_index=True, return_counts=True)
        ):
            user_slice, scores = slice(offset, offset + count), popularity.copy()
            for start, end, weight in zip(
                starts[user_slice], ends[user_slice], weights[user_slice]
            ):
                scores[target_indices[start:end]] += weight * affinity_values[start:end]
            eligible = np.flatnonzero(~np.isin(candidates, products[user_slice]))
            if len(eligible) > size:
                eligible = eligible[
                    scores[eligible] >= np.partition(scores[eligible], -size)[-size]
                ]
            top_indices = eligible[np.argsort(-scores[eligible], stable=True)[:size]]
            recommendations += [
                {
                    "user_id": user,
                    "product_id": candidates[index],
                    "score": scores[index],
                }
                for index in top_indices
            ]
        return pa.Table.from_pylist(
            recommendations,
            pa.schema({"user_id": "int64", "product_id": "int64", "score": "double"}),
        )

    candidate_features = affinities.unionByName(
        popularity_scores, allowMissingColumns=True
    )
    left = group_by_task(
        preferences,
        hash_to_block("user_id", num_customer_blocks),
        replicate_to_blocks(num_candidate_blocks),
    )
    right = group_by_task(
        candidate_features,
        replicate_to_blocks(num_customer_blocks),
        hash_to_block("candidate", num_candidate_blocks),
    )
    top_per_block = left.cogroup(right).applyInArrow(
        score_block, "user_id long, product_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = top_per_block.select(
        "user_id", rank.alias("list_rank"), "product_id", "score"
    )
    return ranked.filter(F.col("list_rank") <= size)
