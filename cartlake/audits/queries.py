"""Entry points that run the audits against a data directory (see `cartlake.dataset`)."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.audits import bronze, drift, exports, silver, topic
from cartlake.dataset import load, load_silver


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, offset gaps and out-of-order timestamps for each topic partition."""
    return topic.audit_offsets(load(spark, data_dir, "order_messages"))


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that violate the rule of one message key and one partition per order."""
    return topic.audit_message_keys(load(spark, data_dir, "order_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the payloads, including those that bronze silently drops."""
    return topic.detect_schema_drift(load(spark, data_dir, "order_messages"))


def topic_replay_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize replayed events by their delay since the original message."""
    return topic.compute_replay_delays(load(spark, data_dir, "order_messages"))


def inbox_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each drop-folder file as loaded, resent, empty or ignored, and list its missing and extra columns."""
    return exports.audit_inbox(load(spark, data_dir, "inbox_files"))


def source_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are dropped or duplicated when the two exports are joined."""
    lines = load(spark, data_dir, "source_order_lines")
    orders = load(spark, data_dir, "source_orders")
    return exports.find_join_mismatches(lines, orders)


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were lost or changed between the exports and silver, or that have no source record."""
    tables = (
        load(spark, data_dir, name)
        for name in ("source_order_lines", "source_orders", "bronze_orders")
    )
    return exports.reconcile_with_silver(*tables, load_silver(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event field: null count, rule violations, distinct count, range and most frequent value."""
    return bronze.profile_columns(load(spark, data_dir, "bronze_orders"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event keys with conflicting duplicates in bronze."""
    return bronze.duplicate_conflicts(load(spark, data_dir, "bronze_orders"))


def bronze_ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in bronze ingestion and flag those where the stream stalled while orders were expected."""
    return bronze.detect_ingest_outages(load(spark, data_dir, "bronze_orders"))


def missing_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entirely missing orders from the gaps in each customer's order numbers."""
    return silver.find_missing_order_numbers(load_silver(spark, data_dir))


def order_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with cart position gaps, or with lines that conflict on customer, order number or time."""
    return silver.check_order_integrity(load_silver(spark, data_dir))


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose reorder flag is inconsistent with the customer's purchase history."""
    return silver.find_inconsistent_reorder_flags(load_silver(spark, data_dir))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are missing from the catalog, have an unknown department or aisle, or have no sales."""
    catalog = (
        load(spark, data_dir, name) for name in ("products", "aisles", "departments")
    )
    return silver.catalog_gaps(load_silver(spark, data_dir), *catalog)


def event_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the topic's weekly drift from bronze in products, timing, cart positions and reorders."""
    return drift.compute_value_drift(
        load(spark, data_dir, "bronze_orders"), load(spark, data_dir, "order_messages")
    )
