"""Prediction of the contents and timing of a customer's next order."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import sum_or_zero
from cartlake.functions.rules import MAX_GAP_DAYS, plausible_gap
from cartlake.models.holdout import (
    SECOND_LAST_ORDER,
    EARLIER_ORDERS,
    LAST_ORDER,
    NEXT_ORDER,
    ORDER_KEY,
    with_order_age,
)
from cartlake.models.linear import fit_linear_predictor, fit_logistic_probability
from cartlake.operators.skew import join_aggregate
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize, materialize_all, release


def _log_odds(successes: Column, trials: Column) -> Column:
    return F.log((successes + 0.5) / (trials - successes + 0.5))


def predict_reorders(silver: DataFrame, target: int = LAST_ORDER) -> DataFrame:
    """Predict the probability that each previously purchased product appears in the customer's `target` order.

    Uses a logistic regression on the customer's purchase frequency and recency for the product, plus
    overall customer and product reorder rates. `bought` is the actual label, if known.
    """
    with limit_task_size(silver.sparkSession):
        lines = materialize(silver.select(*ORDER_KEY, "product_id", "order_number"))
    with limit_task_size(silver.sparkSession, lines.count()):
        predictions = materialize(
            _predict_reorder_probabilities(with_order_age(lines), target)
        )
    release(lines)
    return predictions


def _predict_reorder_probabilities(lines: DataFrame, target: int) -> DataFrame:
    user_product_counts, user_counts = materialize_all(
        _count_orders(lines, "user_id", "product_id"), _count_orders(lines, "user_id")
    )
    purchase_log_odds = _log_odds(F.col("earlier_orders"), F.col("orders") + 1)
    features = [
        purchase_log_odds,
        F.log("earlier_orders"),
        F.log("orders"),
        (F.col("last_bought") == F.col("last_ordered")).cast("double"),
        _log_odds(F.col("user_repeats"), F.col("user_items")),
        _log_odds(F.col("product_repeats"), F.col("product_items")),
    ]
    probability = fit_logistic_probability(
        _build_reorder_examples(user_product_counts, user_counts, target + 1),
        "bought",
        features,
        purchase_log_odds,
    )
    return _build_reorder_examples(user_product_counts, user_counts, target).select(
        "user_id",
        "product_id",
        "earlier_orders",
        "bought",
        probability.alias("probability"),
    )


def _count_orders(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's order count (`orders`) and `latest` order number, as arrays indexed by minimum age."""
    age_conditions = [
        F.col("age") >= age for age in (LAST_ORDER, SECOND_LAST_ORDER, EARLIER_ORDERS)
    ]
    return (
        lines.groupBy(*group_cols, "order_id", "age")
        .agg(F.max("order_number").alias("number"))
        .groupBy(*group_cols)
        .agg(
            F.array(*map(F.count_if, age_conditions)).alias("orders"),
            F.array(
                *(
                    F.max(F.when(condition, F.col("number")))
                    for condition in age_conditions
                )
            ).alias("latest"),
        )
    )


def _build_reorder_examples(
    user_product_counts: DataFrame, user_counts: DataFrame, target_age: int
) -> DataFrame:
    """Build customer-product features from before the order at `target_age` and the `bought` label from that order."""
    prior_count = F.col("orders")[target_age + 1]
    last_order_number = F.col("latest")[target_age + 1]
    bought = (
        F.lit(None)
        if target_age == NEXT_ORDER
        else F.col("orders")[target_age] - prior_count
    )
    examples = user_product_counts.filter(prior_count > 0).select(
        "user_id",
        "product_id",
        prior_count.alias("earlier_orders"),
        last_order_number.alias("last_bought"),
        bought.cast("int").alias("bought"),
    )

    def count_reorders(entity: str) -> DataFrame:
        return examples.groupBy(f"{entity}_id").agg(
            F.count("*").alias(f"{entity}_items"),
            F.count_if(F.col("earlier_orders") > 1).alias(f"{entity}_repeats"),
        )

    user_history = user_counts.select(
        "user_id", prior_count.alias("orders"), last_order_number.alias("last_ordered")
    )
    with_user_features = join_aggregate(
        examples, user_history.join(count_reorders("user"), "user_id"), ["user_id"]
    )
    return join_aggregate(with_user_features, count_reorders("product"), ["product_id"])


def predict_order_gaps(
    silver: DataFrame, target: int = LAST_ORDER, min_earlier_orders: int = 2
) -> DataFrame:
    """Predict the gap in days before each customer's `target` order from their earlier orders.

    A linear regression corrects the customer's mean gap, learning how far to shrink it towards the
    global mean when the customer has few orders.
    """
    orders = silver.groupBy(ORDER_KEY).agg(
        F.max("order_number").alias("order_number"), F.min(plausible_gap()).alias("gap")
    )
    examples = materialize(
        _build_gap_examples(with_order_age(materialize(orders)), [target, target + 1])
    )
    is_target = F.col("about") == target
    has_label = F.col("actual_days").isNotNull()
    global_mean = (
        examples.filter(is_target)
        .agg(F.avg(F.try_divide("gap_sum", "gaps")))
        .first()[0]
    )
    global_mean = MAX_GAP_DAYS / 2 if global_mean is None else global_mean
    user_mean = F.coalesce(F.try_divide("gap_sum", "gaps"), F.lit(global_mean))
    deviation = user_mean - global_mean
    uncertainty = 1 / (F.col("gaps") + 1)

    eligible_examples = examples.filter(F.col("earlier_orders") >= min_earlier_orders)
    training_examples = eligible_examples.filter(~is_target & has_label).withColumn(
        "error", F.col("actual_days") - user_mean
    )
    correction = fit_linear_predictor(
        LinearRegression(),
        training_examples,
        "error",
        [deviation, uncertainty, deviation * uncertainty],
    )
    if correction is None:
        correction = training_examples.agg(F.avg("error")).first()[0] or 0.0
    predicted_days = F.least(
        F.greatest(user_mean + correction, F.lit(0)), F.lit(MAX_GAP_DAYS)
    )
    scoring_examples = eligible_examples.filter(
        is_target if target == NEXT_ORDER else is_target & has_label
    )
    return scoring_examples.select(
        "user_id",
        "earlier_orders",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )


def _build_gap_examples(orders: DataFrame, target_ages: list[int]) -> DataFrame:
    """Return prior gap statistics and the target order's actual gap per customer and target age (`about`)."""
    age = F.col("age")
    target_age = F.col("about")
    gap = F.col("gap")
    return (
        orders.withColumn("about", F.explode(F.lit(target_ages)))
        .groupBy("about", "user_id")
        .agg(
            F.count_if(age > target_age).alias("earlier_orders"),
            F.count(F.when(age > target_age, gap)).alias("gaps"),
            sum_or_zero(F.when(age > target_age, gap)).alias("gap_sum"),
            F.max(F.when(age == target_age, gap)).alias("actual_days"),
        )
    )
