"""Queries that run each batch job once on a data folder (see `cartlake.dataset`) and return its output.

Tables are written to a scratch folder that exists for the lifetime of the Spark application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dataset import load, load_silver, table_path
from cartlake.operators.metrics import union_gold_tables
from cartlake.plans import inspection, rebuild
from cartlake.plans.compaction import CompactedBronze
from cartlake.plans.erasure import erase_customers
from cartlake.plans.export import export_tables
from cartlake.plans.history import CustomerHistory
from cartlake.plans.incremental import IncrementalProductMetrics, IncrementalSilver
from cartlake.plans.lake import GOLD_TABLES, Lake
from cartlake.plans.star import SalesStarSchema
from cartlake.sources.tables import table_overwrite, read_table
from cartlake.workspace import create_scratch_folder


def _create_scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(
        create_scratch_folder(spark, "lake"),
        external_bronze=table_path(data_dir, "bronze_orders"),
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver: the earliest record for each event key, if that record is valid."""
    lake = _create_scratch_lake(spark, data_dir)
    rebuild.rebuild_silver(spark, lake.bronze, lake.silver)
    return read_table(spark, lake.silver)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows excluded from silver, each with its rejection reason."""
    lake = _create_scratch_lake(spark, data_dir)
    quarantine_path = f"{lake.root}/quarantine"
    rebuild.rebuild_silver(spark, lake.bronze, lake.silver, quarantine_path)
    return read_table(spark, quarantine_path)


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three gold tables and return their union under a common schema."""
    lake = _create_scratch_lake(spark, data_dir)
    rebuild.rebuild_silver(spark, lake.bronze, lake.silver)
    rebuild.rebuild_gold(spark, lake.silver, lake.gold)
    return _read_gold_tables(spark, lake)


def _read_gold_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    return union_gold_tables(
        {name: lake.report_table(spark, name) for name in GOLD_TABLES}
    )


def quality_metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the quality table: six counts comparing bronze with silver, plus the run status."""
    lake = _create_scratch_lake(spark, data_dir)
    rebuild.rebuild_silver(spark, lake.bronze, lake.silver)
    return rebuild.rebuild_quality(spark, lake.bronze, lake.silver, lake.quality)


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold and quality tables as one CSV file each and return the export summary."""
    lake = _create_scratch_lake(spark, data_dir)
    rebuild.rebuild_layers(spark, lake)
    return export_tables(spark, lake, lake.exports, single_file=True)


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, schema and five sample rows of bronze, silver and each gold table."""
    lake = _create_scratch_lake(spark, data_dir)
    rebuild.rebuild_silver(spark, lake.bronze, lake.silver)
    rebuild.rebuild_gold(spark, lake.silver, lake.gold)
    return inspection.validate_layers(spark, lake)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold and quality tables and return the formatted executive dashboard tiles."""
    lake = _create_scratch_lake(spark, data_dir)
    rebuild.rebuild_layers(spark, lake)
    return inspection.dashboard_panels(spark, lake, ["tiles"])["tiles"]


def daily_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics for each ingestion date."""
    lake = _create_scratch_lake(spark, data_dir)
    return rebuild.update_quality_history(
        spark, lake.bronze, f"{lake.root}/quality_history"
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze, merge in the topic's new events and return the result."""
    silver = IncrementalSilver(spark, create_scratch_folder(spark, "silver"))
    silver.merge_bronze(load(spark, data_dir, "bronze_orders"))
    silver.merge_messages(load(spark, data_dir, "order_messages"))
    return silver.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bronze in monthly increments and return the product metrics."""
    products = IncrementalProductMetrics(spark, create_scratch_folder(spark, "gold"))
    products.refresh(load(spark, data_dir, "bronze_orders"))
    return products.read()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into a few files per ingestion date and return the result."""
    compacted = CompactedBronze(spark, create_scratch_folder(spark, "compacted"))
    compacted.compact(load(spark, data_dir, "bronze_orders"))
    return compacted.read()


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return the gold tables with the remaining bronze and silver row counts."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    table_overwrite(load(spark, data_dir, "bronze_orders"), lake.bronze)
    rebuild.rebuild_silver(spark, lake.bronze, lake.silver)
    rebuild.rebuild_gold(spark, lake.silver, lake.gold)
    erase_customers(spark, lake, load(spark, data_dir, "erasure_requests"))
    layers = {"bronze_record_count": lake.bronze, "silver_record_count": lake.silver}
    counts = {
        name: F.lit(read_table(spark, path).count()).cast("long")
        for name, path in layers.items()
    }
    return _read_gold_tables(spark, lake).withColumns(counts)


def customer_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze month by month and return the daily SCD Type 2 history of the customer metrics."""
    history = CustomerHistory(spark, create_scratch_folder(spark, "history"))
    history.load(load(spark, data_dir, "bronze_orders"))
    return history.read()


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the sales facts joined to the product, customer and date dimensions."""
    star = SalesStarSchema(spark, create_scratch_folder(spark, "star"))
    catalog = (
        load(spark, data_dir, name) for name in ("products", "aisles", "departments")
    )
    star.load(load_silver(spark, data_dir), *catalog)
    columns = """
        order_id product_id add_to_cart_order user_id order_hour_of_day reordered product_key customer_key
        sales_date week_start first_sales_date in_catalog product_name aisle department
    """
    return star.read().select(columns.split())
