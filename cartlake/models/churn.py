"""Customer churn prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.functions.rules import MAX_GAP_DAYS, plausible_gap
from cartlake.models.linear import fit_logistic_probability
from cartlake.workspace import materialize


def predict_churn(
    silver: DataFrame, horizon: int = 28, backtest: bool = True
) -> DataFrame:
    """Predict each customer's probability of placing no orders for `horizon` days.

    The prediction window is the last `horizon` days of silver in a `backtest`, otherwise the days that follow.
    A logistic regression is trained on the preceding window, using recency, the customer's usual order gap,
    order count and tenure. `churned` is the actual label, if known.
    """
    day = F.unix_date(utc_date("ingestion_timestamp")).alias("day")
    gap = F.min(plausible_gap()).alias("gap")
    orders = materialize(silver.groupBy("user_id", "order_id", day).agg(gap))
    cutoff_day = (
        (orders.agg(F.max("day")).first()[0] or 0) + 1 - (horizon if backtest else 0)
    )

    overdue_ratio = F.col("idle_days") / (F.col("usual_gap") + 1)
    features = [
        *map(F.log, ("idle_days", "earlier_orders", "known_days")),
        F.log1p("usual_gap"),
        F.log1p(overdue_ratio),
    ]
    probability = fit_logistic_probability(
        _build_churn_examples(orders, cutoff_day - horizon, horizon),
        "churned",
        features,
        F.log(overdue_ratio / 2),
    )
    churned = F.when(F.lit(backtest), F.col("churned")).alias("churned")
    scoring_examples = _build_churn_examples(orders, cutoff_day, horizon)
    return scoring_examples.select(
        "user_id",
        "earlier_orders",
        "idle_days",
        churned,
        probability.alias("probability"),
    )


def _build_churn_examples(
    orders: DataFrame, cutoff_day: int, horizon: int
) -> DataFrame:
    """Build per-customer features from before `cutoff_day` and the `churned` label from the next `horizon` days."""
    is_before_cutoff = F.col("day") < cutoff_day
    return (
        orders.filter(F.col("day") < cutoff_day + horizon)
        .groupBy("user_id")
        .agg(
            F.count_distinct(F.when(is_before_cutoff, F.col("order_id"))).alias(
                "earlier_orders"
            ),
            (cutoff_day - F.max(F.when(is_before_cutoff, F.col("day")))).alias(
                "idle_days"
            ),
            (cutoff_day - F.min("day")).alias("known_days"),
            F.coalesce(
                F.avg(F.when(is_before_cutoff, F.col("gap"))), F.lit(MAX_GAP_DAYS / 2)
            ).alias("usual_gap"),
            F.bool_and(is_before_cutoff).cast("int").alias("churned"),
        )
        .filter("earlier_orders > 0")
    )
