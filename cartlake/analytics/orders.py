"""Order analytics: basket contents, cart size and timing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import avg_cart_size, estimated_revenue, reorder_rate
from cartlake.functions.rules import plausible_gap
from cartlake.operators.metrics import measures
from cartlake.operators.skew import join_aggregate, running_totals
from cartlake.operators.totals import sum_column

# Sentinel for "all days" or "all hours" in subtotal and grand total rows.
ALL = -1

NO_GAP = -1
IMPLAUSIBLE_GAP = -2

UNKNOWN_CHANNEL = "unknown"

CART_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_baskets(silver: DataFrame) -> DataFrame:
    """Return one row per order with products sorted by cart position. Order attributes come from the first line."""
    header_cols = ("user_id", "order_number", "order_dow", "order_hour_of_day")
    line_cols = ("add_to_cart_order", "product_id")
    orders = silver.groupBy("order_id").agg(
        F.min(F.struct(*line_cols, *header_cols)).alias("first_line"),
        F.sort_array(F.collect_list(F.struct(*line_cols))).alias("lines"),
        F.count("*").alias("cart_size"),
        *measures("total_reorders"),
    )
    return orders.select(
        "order_id",
        *(f"first_line.{name}" for name in header_cols),
        F.col("lines.product_id").alias("product_ids"),
        "cart_size",
        "total_reorders",
        estimated_revenue("cart_size").alias("estimated_value"),
    )


def weekday_hour_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate sales by day of week and hour, with exact subtotals for each and a grand total.

    Lines are pre-aggregated by order because the cube and its distinct counts expand every input row.
    """
    time_cols = ["order_dow", "order_hour_of_day"]
    additive_measures = ("total_products", "total_reorders")
    return (
        silver.groupBy(*time_cols, "order_id", "user_id")
        .agg(*measures(*additive_measures))
        .cube(*time_cols)
        .agg(
            *measures("total_orders", "unique_users"),
            *(F.sum(name).alias(name) for name in additive_measures),
        )
        .select("*", reorder_rate())
        .fillna(ALL, time_cols)
    )


def reorder_by_cart_position(silver: DataFrame) -> DataFrame:
    """Compute volume, reorder rate and cumulative share of order lines by cart position."""
    position_stats = silver.groupBy("add_to_cart_order").agg(
        *measures("total_products", "total_orders", "total_reorders")
    )
    cumulative_stats = running_totals(
        position_stats, [], ["add_to_cart_order"], so_far=F.col("total_products")
    )
    share = F.try_divide(
        "so_far", F.lit(sum_column(cumulative_stats, "total_products"))
    )
    return cumulative_stats.select(
        *position_stats.columns, reorder_rate(), share.alias("cumulative_share")
    )


def reorder_by_order_gap(silver: DataFrame) -> DataFrame:
    """Compute cart size and reorder rate, bucketed by whole days since the customer's previous order."""
    fallback_bucket = F.when(F.isnull("days_since_prior_order"), NO_GAP).otherwise(
        IMPLAUSIBLE_GAP
    )
    return (
        silver.groupBy(
            F.coalesce(plausible_gap().cast("int"), fallback_bucket).alias("gap_bucket")
        )
        .agg(
            *measures(
                "total_orders", "unique_users", "total_products", "total_reorders"
            )
        )
        .select("*", avg_cart_size(), reorder_rate())
        .drop("total_reorders")
    )


def compute_channel_metrics(silver: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by channel, found only in the order export. Missing or conflicting channels map to `unknown`."""
    channel = F.nullif(F.lower(F.trim("sales_channel")), F.lit(""))
    unique_channel = F.when(F.min(channel) == F.max(channel), F.min(channel))
    return (
        join_aggregate(
            silver,
            orders.groupBy("order_id").agg(unique_channel.alias("channel")),
            ["order_id"],
            "left",
        )
        .groupBy(F.coalesce("channel", F.lit(UNKNOWN_CHANNEL)).alias("sales_channel"))
        .agg(
            *measures(
                "total_orders", "unique_users", "total_products", "total_reorders"
            )
        )
        .select("*", avg_cart_size(), reorder_rate(), estimated_revenue())
    )


def estimate_cart_size_quantiles(
    silver: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median and upper percentiles of cart size, per hour of day and overall."""
    quantiles = F.percentile_approx(
        "cart_size", list(CART_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        silver.groupBy("order_id")
        .agg(
            F.min("order_hour_of_day").alias("order_hour_of_day"),
            F.count("*").alias("cart_size"),
        )
        .rollup("order_hour_of_day")
        .agg(
            F.count("*").alias("total_orders"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(CART_QUANTILES)
            ),
            F.max("cart_size").alias("max_cart_size"),
        )
        .fillna(ALL, ["order_hour_of_day"])
    )
