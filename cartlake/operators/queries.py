"""Dashboard metrics and export checks, computed directly from a data directory (see `cartlake.dataset`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dataset import load, load_silver
from cartlake.functions.rules import is_valid
from cartlake.operators import events, messages, quality, reports
from cartlake.operators.cleaning import clean_silver
from cartlake.operators.metrics import (
    customer_metrics,
    hourly_metrics,
    product_metrics,
    product_sales,
)
from cartlake.schema import MESSAGE
from cartlake.workspace import materialize


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and customer counts, estimated revenue, average order value and reorder rate."""
    silver = load_silver(spark, data_dir)
    return reports.executive_kpis(hourly_metrics(silver), customer_metrics(silver))


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold per second, minute, hour and day, assuming the data covers one day."""
    return reports.product_velocity(hourly_metrics(load_silver(spark, data_dir)))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and estimated revenue by hour of day."""
    return reports.hourly_revenue(hourly_metrics(load_silver(spark, data_dir)))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and estimated revenue by product."""
    return reports.product_revenue(product_metrics(load_silver(spark, data_dir)))


def cart_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average cart size and reorder rate by customer."""
    return reports.cart_vs_reorder(customer_metrics(load_silver(spark, data_dir)))


def reorder_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reordered and first-time product purchases."""
    return reports.reorder_mix(hourly_metrics(load_silver(spark, data_dir)))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the most products ordered."""
    return reports.peak_hour(hourly_metrics(load_silver(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most ordered products, ranking by row count first to limit distinct counts to those products."""
    silver = materialize(
        load_silver(spark, data_dir).select(
            "product_id", "order_id", "user_id", "reordered"
        )
    )
    top_sellers = reports.top_products(product_sales(silver))
    return reports.top_products(
        product_metrics(
            silver.join(F.broadcast(top_sellers), "product_id", "left_semi")
        )
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 customers who bought the most products."""
    return reports.top_customers(customer_metrics(load_silver(spark, data_dir)))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics as one row, including the silver-to-bronze row ratio."""
    bronze = load(spark, data_dir, "bronze_orders")
    return quality.quality_score(quality.quality_metrics(bronze, clean_silver(bronze)))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six text insights shown on the dashboard."""
    bronze = load(spark, data_dir, "bronze_orders")
    silver = clean_silver(bronze)
    return reports.key_insights(
        hourly_metrics(silver), quality.quality_metrics(bronze, silver)
    )


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the two source exports, their join, bronze and silver."""
    lines = load(spark, data_dir, "source_order_lines")
    orders = load(spark, data_dir, "source_orders")
    bronze = load(spark, data_dir, "bronze_orders")
    return events.count_rows_by_stage(lines, orders, bronze, clean_silver(bronze))


def limit_events(
    spark: SparkSession, data_dir: str, limit: int | None = events.DEFAULT_EVENT_LIMIT
) -> DataFrame:
    """Return the events that a run capped at `limit` would publish. None or 0 disables the limit."""
    lines = load(spark, data_dir, "source_order_lines")
    orders = load(spark, data_dir, "source_orders")
    return events.build_events_from_exports(lines, orders, limit)


def message_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's first ten messages as text."""
    return messages.preview_messages(load(spark, data_dir, "order_messages"))


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid events from the topic's rejected messages."""
    decoded = messages.decode_events(
        load(spark, data_dir, "order_messages"), keep=MESSAGE.names
    )
    return messages.repair_events(decoded.filter(~is_valid()))
