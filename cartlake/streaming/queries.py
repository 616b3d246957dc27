"""Run each streaming job over all data in a data folder (see `cartlake.dataset`) and return its final table.

Tables and checkpoints are written to a scratch folder that exists for the lifetime of the Spark application.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.dataset import load, load_stream
from cartlake.schema import BRONZE
from cartlake.sources.tables import read_table
from cartlake.streaming import gold
from cartlake.streaming.monitors import LateMessageLog, QualityMonitor, VolumeAlerts
from cartlake.streaming.orders import InboxJoin, OrderSessionizer
from cartlake.streaming.runtime import AVAILABLE_NOW_TRIGGER
from cartlake.streaming.silver import LiveSilver
from cartlake.streaming.sketches import DailyReach, HeavyHitters
from cartlake.workspace import create_scratch_folder


def _run_available_now(
    spark: SparkSession, data_dir: str, job_type: type, source: str = "order_messages"
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    job.start(
        load_stream(spark, data_dir, source), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return job.read()


def _run_silver_consumer(
    spark: SparkSession, data_dir: str, consumer_type: type, *catalog: DataFrame
) -> DataFrame:
    root = create_scratch_folder(spark, "stream")
    consumer = consumer_type(spark, root, *catalog)
    messages = load_stream(spark, data_dir, "order_messages")
    LiveSilver(spark, root, [consumer]).start(
        messages, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return consumer.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver directly from the topic, keeping the earliest-sent record of each event if it is valid."""
    return _run_available_now(spark, data_dir, LiveSilver)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold metrics by hour of day."""
    return _run_silver_consumer(spark, data_dir, gold.LiveHourlyMetrics)


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold metrics by customer."""
    return _run_silver_consumer(spark, data_dir, gold.LiveCustomerMetrics)


def stream_department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by day and department."""
    catalog = load(spark, data_dir, "products"), load(spark, data_dir, "departments")
    return _run_silver_consumer(spark, data_dir, gold.LiveDepartmentSales, *catalog)


def stream_product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product throughput and revenue over a one-hour sliding window."""
    return _run_silver_consumer(spark, data_dir, gold.LiveProductVelocity)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most ordered products per day."""
    return _run_silver_consumer(spark, data_dir, gold.LiveTrendingProducts)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the topic."""
    return _run_available_now(spark, data_dir, QualityMonitor)


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in hourly message volume against a trailing seven-day baseline."""
    return _run_available_now(spark, data_dir, VolumeAlerts)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than ten minutes behind their partition's running maximum send time."""
    return _run_available_now(spark, data_dir, LateMessageLog)


def stream_approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per day."""
    return _run_available_now(spark, data_dir, DailyReach)


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.5% of the topic's valid events."""
    return _run_available_now(spark, data_dir, HeavyHitters)


def stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble orders from their line messages, returning one row per session."""
    return _run_available_now(spark, data_dir, OrderSessionizer)


def stream_inbox_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and order-line files in the landing folders into events."""
    return _run_available_now(spark, data_dir, InboxJoin, "inbox_files")
