"""Anomaly scoring of incoming orders against each customer's usual size, timing and product mix.

An order's features (the `trait` column) are its weekday, time-of-day bucket and products. A feature's
negative log-likelihood (NLL) is the negative log of the fraction of the customer's orders that have it.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import ratio_or_zero
from cartlake.models.holdout import ORDER_KEY
from cartlake.operators.skew import join_aggregate
from cartlake.operators.totals import sum_column
from cartlake.session import run_concurrently
from cartlake.workspace import materialize, materialize_all

# Weight, in observations, of the shop-wide prior used to smooth each customer's statistics.
PRIOR_WEIGHT = 3

# Standard deviation floor. Sizes and NLLs are on a log scale, so a 10% change is never anomalous.
MIN_DEVIATION = 0.1

# NLLs within an order are correlated, so their mean varies more than if they were independent.
WITHIN_ORDER_CORRELATION = 0.1

HOURS_PER_PART_OF_DAY = 3

ASPECTS = ("size", "timing", "product_mix")

_FEATURE_KEY = ["aspect", "trait"]


@dataclass(frozen=True)
class OrderBaseline:
    """Statistics from historical orders. Each DataFrame is materialized and can be reused across batches."""

    orders: int
    customers: DataFrame
    shop_traits: DataFrame
    customer_traits: DataFrame
    moments: DataFrame


def learn_habits(history: DataFrame) -> OrderBaseline:
    """Compute each customer's feature counts and the moments of their historical log cart sizes and NLLs."""
    orders, features = _extract_orders_and_features(history)
    customers, customer_counts = materialize_all(
        orders.groupBy("user_id").agg(F.count("*").alias("earlier_orders")),
        features.groupBy("user_id", *_FEATURE_KEY).agg(F.count("*").alias("own")),
    )
    shop_counts = materialize(
        customer_counts.groupBy(_FEATURE_KEY).agg(F.sum("own").alias("anyone"))
    )
    total_orders = sum_column(customers, "earlier_orders")

    # Use leave-one-out counts so that historical orders are scored the same way as incoming ones.
    feature_counts = customer_counts.join(shop_counts, _FEATURE_KEY).join(
        customers, "user_id"
    )
    observations = feature_counts.select(
        "user_id",
        "aspect",
        _negative_log_likelihood(total_orders, left_out=1).alias("x"),
        "own",
    ).union(orders.select("user_id", F.lit("size"), F.log("cart_size"), F.lit(1)))
    moments = observations.groupBy("user_id", "aspect").agg(
        F.expr("sum(own) AS n"),
        F.expr("sum(own * x) AS total"),
        F.expr("sum(own * x * x) AS squares"),
    )
    return OrderBaseline(
        total_orders, customers, shop_counts, customer_counts, materialize(moments)
    )


def score_orders(
    baseline: OrderBaseline, incoming: DataFrame, alert_threshold: float = 4.0
) -> DataFrame:
    """Return one scored row per order in the cleaned `incoming` events. New customers use the shop-wide baseline.

    Each aspect's score is a z-score against the customer's mean and standard deviation. The
    `anomaly_score` is the L2 norm of those scores. Unusually small carts contribute to it, but
    negative timing and product mix scores are clipped to zero.
    """
    orders, features = _extract_orders_and_features(incoming)
    mean_nlls = (
        features.join(baseline.shop_traits, _FEATURE_KEY, "left")
        .join(baseline.customer_traits, ["user_id", *_FEATURE_KEY], "left")
        .join(baseline.customers, "user_id", "left")
        .fillna(0)
        .groupBy(*ORDER_KEY, "earlier_orders", "aspect")
        .agg(
            F.avg(_negative_log_likelihood(baseline.orders)).alias("x"),
            F.count("*").alias("traits"),
        )
    )
    sizes = orders.select(
        *ORDER_KEY,
        "cart_size",
        F.lit("size").alias("aspect"),
        F.log("cart_size").alias("x"),
    )
    observations = mean_nlls.unionByName(sizes, allowMissingColumns=True)

    aspect, score = F.col("aspect"), F.col("score")
    severity = F.when(aspect == "size", F.abs(score)).otherwise(
        F.greatest(score, F.lit(0.0))
    )
    return (
        _add_z_score(observations, baseline.moments)
        .groupBy("order_id", "user_id")
        .agg(
            F.max("earlier_orders").alias("earlier_orders"),
            F.max("cart_size").alias("cart_size"),
            *(
                F.max(F.when(aspect == name, score)).alias(f"{name}_score")
                for name in ASPECTS
            ),
            F.sqrt(F.sum(severity * severity)).alias("anomaly_score"),
            F.max_by(aspect, F.struct(severity, aspect)).alias("main_reason"),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= alert_threshold)
    )


def score_new_orders(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Fit a baseline on `history` and score the `incoming` orders, skipping any already in `history`."""
    history = materialize(
        history.select(*ORDER_KEY, "product_id", "order_dow", "order_hour_of_day")
    )
    new_events = join_aggregate(
        incoming, history.select("order_id").distinct(), ["order_id"], "left_anti"
    )
    steps = partial(learn_habits, history), partial(
        materialize, new_events.select(history.columns)
    )
    return score_orders(*run_concurrently(history.sparkSession, *steps))


def _extract_orders_and_features(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = materialize(
        events.groupBy(ORDER_KEY).agg(
            F.count("*").alias("cart_size"),
            F.min("order_dow").alias("weekday"),
            F.floor(F.min("order_hour_of_day") / HOURS_PER_PART_OF_DAY).alias(
                "part_of_day"
            ),
        )
    )
    # Timing features share one ID range: 0-6 for weekdays, followed by the time-of-day buckets.
    timing = F.explode(F.array("weekday", 7 + F.col("part_of_day")))
    products = events.select(*ORDER_KEY, F.lit("product_mix"), "product_id")
    return orders, orders.select(*ORDER_KEY, F.lit("timing"), timing).union(
        products
    ).toDF(*ORDER_KEY, *_FEATURE_KEY)


def _negative_log_likelihood(total_orders: int, left_out: int = 0) -> Column:
    prior = (F.col("anyone") - left_out + 1) / (total_orders + 2)
    smoothed_count = F.col("own") - left_out + PRIOR_WEIGHT * prior
    return -F.log(smoothed_count / (F.col("earlier_orders") - left_out + PRIOR_WEIGHT))


def _add_z_score(observations: DataFrame, moments: DataFrame) -> DataFrame:
    """Add the z-score of `x` as `score`, shrinking the customer's mean and variance towards the shop-wide values."""
    shop_moments = moments.groupBy("aspect").agg(
        F.expr("sum(total) / sum(n) AS shop_total"),
        F.expr("sum(squares) / sum(n) AS shop_squares"),
    )
    mean, mean_square = (
        (F.col(name) + PRIOR_WEIGHT * F.col(f"shop_{name}"))
        / (F.col("n") + PRIOR_WEIGHT)
        for name in ("total", "squares")
    )
    variance_factor = WITHIN_ORDER_CORRELATION + (
        1 - WITHIN_ORDER_CORRELATION
    ) / F.coalesce("traits", F.lit(1))
    stddev = F.sqrt(
        F.greatest(
            (mean_square - mean * mean) * variance_factor, F.lit(MIN_DEVIATION**2)
        )
    )
    return (
        observations.join(moments, ["user_id", "aspect"], "left")
        .fillna(0, ["n", "total", "squares"])
        # Safe to broadcast: only one row per aspect.
        .join(F.broadcast(shop_moments), "aspect", "left")
        .withColumn("score", ratio_or_zero(F.col("x") - mean, stddev))
    )
