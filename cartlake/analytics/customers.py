"""Customer analytics. Shared accounts can cause heavy skew, so no window is partitioned by customer alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import estimated_revenue
from cartlake.functions.rules import plausible_gap
from cartlake.operators.metrics import customer_metrics, measures
from cartlake.operators.skew import join_aggregate, running_totals
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize, release

RFM_LEVELS = 5


def compute_product_history(silver: DataFrame) -> DataFrame:
    """Compute purchase history per customer and product, ranking each customer's products by order count."""
    user_product_stats = silver.groupBy("user_id", "product_id").agg(
        F.count_distinct("order_id").alias("product_orders"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
        F.avg("add_to_cart_order").alias("avg_cart_position"),
    )
    user_stats = silver.groupBy("user_id").agg(
        *measures("total_orders"), F.max("order_number").alias("latest")
    )
    history = join_aggregate(user_product_stats, user_stats, ["user_id"]).select(
        *user_product_stats.columns,
        (F.col("product_orders") / F.col("total_orders")).alias("order_share"),
        (F.col("latest") - F.col("last_order_number")).alias("orders_since_last"),
    )
    return running_totals(
        history,
        ["user_id"],
        [F.desc("product_orders"), "product_id"],
        favourite_rank=F.lit(1),
    )


def build_order_timeline(silver: DataFrame) -> DataFrame:
    """Sequence each customer's orders, adding days since the first order and overlap with the previous basket."""
    columns = (
        "user_id",
        "order_id",
        "product_id",
        "order_number",
        plausible_gap().alias("gap_days"),
    )
    with limit_task_size(silver.sparkSession):
        lines = materialize(silver.select(*columns))
    with limit_task_size(silver.sparkSession, 2 * lines.count()):
        timeline = materialize(_build_timeline(lines))
    release(lines)
    return timeline


def _build_timeline(lines: DataFrame) -> DataFrame:
    order_key = ["user_id", "order_id"]
    sort_cols = ["order_number", "order_id"]
    orders = lines.groupBy(*order_key).agg(
        *(F.min(name).alias(name) for name in ("order_number", "gap_days"))
    )
    first_orders = orders.groupBy("user_id").agg(
        F.min_by("order_id", F.struct(*sort_cols)).alias("first_order")
    )
    days_since_previous = F.when(
        F.col("order_id") != F.col("first_order"), F.col("gap_days")
    )
    timeline = running_totals(
        join_aggregate(orders, first_orders, ["user_id"]),
        ["user_id"],
        sort_cols,
        order_seq=F.lit(1),
        elapsed_days=F.coalesce(days_since_previous, F.lit(0.0)),
    ).select(*order_key, "order_seq", "gap_days", "elapsed_days")

    overlap = _compute_basket_overlap(
        join_aggregate(lines, timeline.select(*order_key, "order_seq"), order_key)
    )
    has_previous = F.col("order_seq") > 1
    return timeline.join(overlap, ["user_id", "order_seq"]).select(
        *timeline.columns,
        "distinct_products",
        *(
            F.when(has_previous, F.col(name)).alias(name)
            for name in ("kept_products", "dropped_products")
        ),
    )


def _compute_basket_overlap(lines: DataFrame) -> DataFrame:
    """Compare the products in consecutive baskets by exploding each line into its own order and the next."""
    in_current = F.col("here")
    in_previous = F.col("before")
    return (
        lines.withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(
            "user_id",
            (F.col("order_seq") + F.col("step")).alias("order_seq"),
            "product_id",
        )
        .agg((F.min("step") == 0).alias("here"), (F.max("step") == 1).alias("before"))
        .groupBy("user_id", "order_seq")
        .agg(
            F.count_if(in_current).alias("distinct_products"),
            F.count_if(in_current & in_previous).alias("kept_products"),
            F.count_if(~in_current).alias("dropped_products"),
        )
    )


def compute_rfm_scores(silver: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend by exact quintile (1 to 5). Ties get the same score.

    Score thresholds come from a histogram of each measure, which avoids a global sort of customers.
    """
    last_day = F.unix_date(utc_date(F.max("ingestion_timestamp"))).alias("last_day")
    customers = materialize(
        silver.groupBy("user_id").agg(
            last_day, *measures("total_orders", "total_products")
        )
    )
    score_names = {
        "last_day": "recency_score",
        "total_orders": "frequency_score",
        "total_products": "monetary_score",
    }
    upper_bounds = _compute_score_upper_bounds(
        customers.unpivot([], list(score_names), "measure", "value")
    )

    def score_measure(measure: str) -> Column:
        cases = [
            F.when(F.col(measure) <= bound, score)
            for score, bound in upper_bounds.get(measure, [])
        ]
        return F.coalesce(*cases, F.lit(RFM_LEVELS))

    latest_day = max(
        (bound for _, bound in upper_bounds.get("last_day", [])), default=0
    )
    return customers.select(
        "user_id",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "total_orders",
        estimated_revenue(),
        *(score_measure(measure).alias(name) for measure, name in score_names.items()),
    )


def _compute_score_upper_bounds(
    measure_values: DataFrame,
) -> dict[str, list[tuple[int, int]]]:
    """Map each measure to (score, maximum value) pairs for its observed scores, in ascending score order."""
    measure_window = Window.partitionBy("measure")
    histogram = (
        measure_values.groupBy("measure", "value")
        .count()
        .withColumn(
            "worse",
            F.sum("count").over(measure_window.orderBy("value")) - F.col("count"),
        )
        .withColumn("everyone", F.sum("count").over(measure_window))
    )
    max_values = histogram.groupBy(
        "measure", F.expr(f"1 + {RFM_LEVELS} * worse DIV everyone")
    ).agg(F.max("value"))
    upper_bounds: dict[str, list[tuple[int, int]]] = {}
    for measure, score, bound in sorted(max_values.collect()):
        upper_bounds.setdefault(measure, []).append((score, bound))
    return upper_bounds


def cart_reorder_density(silver: DataFrame, rate_bins: int = 20) -> DataFrame:
    """Bin customers by cart size and reorder rate, for datasets too large to plot individually."""
    return (
        customer_metrics(silver)
        .groupBy(
            F.expr("total_products DIV total_orders").alias("cart_size_bin"),
            F.expr(f"{rate_bins:d} * total_reorders DIV total_products")
            .cast("int")
            .alias("reorder_bin"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_products").alias("total_products"),
        )
    )
