"""KPIs, chart data and text insights for the sales dashboard, derived from the gold and quality tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import SECONDS_PER_DAY
from cartlake.functions.numbers import (
    AVERAGE_PRICE,
    estimated_revenue,
    ratio_or_zero,
    sum_or_zero,
)
from cartlake.functions.text import (
    format_count,
    format_decimal,
    format_money,
    format_percent,
)
from cartlake.operators.quality import quality_score
from cartlake.operators.totals import combine_single_row_frames

LEADERBOARD_SIZE = 25

# Maps each id column to its display name column and label prefix.
_DISPLAY_NAMES = {
    "product_id": ("product_name", "Product"),
    "user_id": ("customer_name", "Customer"),
}


def with_display_names(gold: DataFrame) -> DataFrame:
    """Add a label such as `Product 7` or `Customer 7` after each id column."""
    columns = []
    for name in gold.columns:
        columns.append(F.col(name))
        if name in _DISPLAY_NAMES:
            label_col, prefix = _DISPLAY_NAMES[name]
            columns.append(
                F.concat(F.lit(f"{prefix} "), F.col(name).cast("string")).alias(
                    label_col
                )
            )
    return gold.select(*columns)


def hourly_revenue(hourly: DataFrame, price: float = AVERAGE_PRICE) -> DataFrame:
    """Add estimated revenue to the hourly metrics."""
    return hourly.select("*", estimated_revenue(price=price))


def product_revenue(product: DataFrame, price: float = AVERAGE_PRICE) -> DataFrame:
    """Add display names and estimated revenue to the product metrics."""
    return with_display_names(product).select(
        "*", estimated_revenue("total_product_events", price)
    )


def hourly_volume(hourly: DataFrame) -> DataFrame:
    """Return product counts sorted by hour of day for the volume charts."""
    return hourly.select("order_hour_of_day", "total_products").orderBy(
        "order_hour_of_day"
    )


def cart_vs_reorder(customer: DataFrame) -> DataFrame:
    """Return scatter plot data per customer: average cart size, reorder rate and product count as the weight."""
    return customer.select("user_id", "avg_cart_size", "reorder_rate", "total_products")


def sales_totals(hourly: DataFrame, price: float = AVERAGE_PRICE) -> DataFrame:
    """Sum the hourly metrics into one row. An order with lines in two different hours is counted twice."""
    count_cols = ("total_orders", "total_products", "total_reorders")
    totals = hourly.agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    return totals.select("*", estimated_revenue(price=price))


def unique_customers(customer: DataFrame) -> DataFrame:
    """Return one row with the distinct customer count."""
    return customer.agg(F.count_distinct("user_id").alias("unique_customers"))


def executive_kpis(
    hourly: DataFrame, customer: DataFrame, price: float = AVERAGE_PRICE
) -> DataFrame:
    """Return one row of unrounded executive KPIs. All values are zero if there are no sales."""
    return combine_single_row_frames(
        sales_totals(hourly, price), unique_customers(customer)
    ).select(
        "total_orders",
        "total_products",
        "total_reorders",
        "unique_customers",
        "estimated_revenue",
        ratio_or_zero("estimated_revenue", "total_orders").alias("avg_order_value"),
        ratio_or_zero("total_reorders", "total_products").alias("reorder_rate"),
    )


def product_velocity(hourly: DataFrame, days: float = 1) -> DataFrame:
    """Return one row of product throughput rates. Gold has no dates, so `days` specifies the period covered."""
    return sales_totals(hourly).select(*_throughput_rates(days))


def _throughput_rates(days: float = 1) -> list[Column]:
    per_day = F.col("total_products") / days
    return [
        (per_day / SECONDS_PER_DAY).alias("products_per_second"),
        (per_day / (24 * 60)).alias("products_per_minute"),
        (per_day / 24).alias("products_per_hour"),
        F.round(per_day).cast("long").alias("products_per_day"),
    ]


def reorder_mix(hourly: DataFrame) -> DataFrame:
    """Return product counts for reordered and first-time purchases as two rows."""
    purchase_counts = sales_totals(hourly).select(
        F.col("total_reorders").alias("Reordered"),
        (F.col("total_products") - F.col("total_reorders")).alias("First-Time"),
    )
    return purchase_counts.unpivot([], None, "purchase_type", "product_count")


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Return the hour with the most products sold (earliest on ties), or no rows if there are no sales."""
    return (
        hourly_volume(hourly)
        .orderBy(F.desc("total_products"), "order_hour_of_day")
        .limit(1)
    )


def top_products(
    product: DataFrame, k: int = LEADERBOARD_SIZE, price: float = AVERAGE_PRICE
) -> DataFrame:
    """Return the top `k` products by order line count, breaking ties by lowest id."""
    return product_revenue(
        _rank_top_k(product, "total_product_events", "product_id", k), price
    )


def top_customers(customer: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `k` customers by products purchased, breaking ties by lowest id."""
    return with_display_names(_rank_top_k(customer, "total_products", "user_id", k))


def _rank_top_k(gold: DataFrame, metric_col: str, id_col: str, k: int) -> DataFrame:
    """Rank the top `k` rows. Each task keeps its local top `k`, and the window runs only on the final `k`."""
    sort_order = (F.desc(metric_col), F.asc(id_col))
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return gold.orderBy(*sort_order).limit(k).select(rank.alias("sales_rank"), "*")


def format_kpis(metrics: DataFrame) -> DataFrame:
    """Format one row of KPIs, throughput rates and quality metrics as text for the dashboard tiles."""
    return metrics.select(
        format_money("estimated_revenue").alias("total_revenue"),
        format_count("total_orders").alias("total_orders"),
        format_count("total_products").alias("total_products"),
        format_count("unique_customers").alias("unique_customers"),
        format_money("avg_order_value").alias("avg_order_value"),
        format_decimal("products_per_second").alias("products_per_second"),
        format_count("products_per_minute").alias("products_per_minute"),
        format_count("products_per_hour").alias("products_per_hour"),
        format_count("bronze_record_count").alias("bronze_rows"),
        format_count("silver_record_count").alias("silver_rows"),
        format_count("duplicate_record_count").alias("duplicates"),
        format_count("null_records").alias("null_records"),
        format_percent("valid_rate").alias("quality_score"),
    )


def dashboard_tiles(
    hourly: DataFrame,
    customer: DataFrame,
    quality: DataFrame,
    price: float = AVERAGE_PRICE,
) -> DataFrame:
    """Return one row of formatted tile values for the executive page."""
    kpis = executive_kpis(hourly, customer, price).select("*", *_throughput_rates())
    return format_kpis(combine_single_row_frames(kpis, quality_score(quality)))


def key_insights(hourly: DataFrame, quality: DataFrame) -> DataFrame:
    """Return six numbered insights on throughput, peak hour, reorders and quality, or no rows without sales."""
    sales = hourly.agg(
        F.sum("total_products").alias("total_products"),
        ratio_or_zero(F.sum("total_reorders"), F.sum("total_products")).alias(
            "reorder_rate"
        ),
        F.expr(
            "max_by(order_hour_of_day, (total_products, -order_hour_of_day)) AS peak_hour"
        ),
    )
    metrics = combine_single_row_frames(
        sales, quality_score(quality).select("valid_rate")
    ).select("*", *_throughput_rates())
    # Insight templates in display order, each mapped to the value for its placeholder.
    templates = {
        "Products are moving at %s products per second.": format_decimal(
            "products_per_second"
        ),
        "Products are moving at %s products per hour.": format_count(
            "products_per_hour"
        ),
        "Estimated daily product movement is %s products.": format_count(
            "products_per_day"
        ),
        "Peak traffic hour is %s:00.": F.col("peak_hour"),
        "Current reorder rate is %s.": format_percent("reorder_rate"),
        "Data quality score is %s.": format_percent("valid_rate"),
    }
    insights = F.array(
        *(F.format_string(template, value) for template, value in templates.items())
    )
    return (
        metrics.filter("products_per_day > 0")
        .select(F.posexplode(insights).alias("index", "insight"))
        .select((F.col("index") + 1).alias("insight_number"), "insight")
    )
