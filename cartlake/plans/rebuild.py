"""Rebuild the silver, gold and quality tables from their upstream layers. Reruns leave no stale rows."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.cleaning import (
    INGESTION_ORDER,
    get_quarantined_events,
    clean_silver_clustered_by_order,
    clean_silver,
)
from cartlake.operators.metrics import customer_metrics, hourly_metrics, product_metrics
from cartlake.operators.quality import daily_quality, quality_metrics
from cartlake.plans.lake import GOLD_TABLES, Lake
from cartlake.schema import BRONZE
from cartlake.session import run_concurrently
from cartlake.sizing import limit_task_size
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.tables import (
    DEFAULT_FORMAT,
    validate_no_path_overlap,
    table_overwrite,
    read_table,
)

log = logging.getLogger(__name__)


def read_bronze(
    spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read a snapshot of bronze. Files are listed once, so rows the stream appends later are excluded."""
    return read_table(spark, path, table_format, BRONZE).select(*BRONZE.names)


def rebuild_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> int:
    """Overwrite silver and, optionally, the quarantine table. Return the silver row count."""
    validate_no_path_overlap(
        spark, *filter(None, (bronze_path, silver_path, quarantine_path))
    )
    bronze = read_bronze(spark, bronze_path, table_format)
    silver = _write_silver(bronze, INGESTION_ORDER, silver_path, table_format)
    row_count = silver.count()
    if quarantine_path:
        with limit_task_size(spark, row_count):
            table_overwrite(
                get_quarantined_events(bronze, silver), quarantine_path, table_format
            )
    log.info("Wrote %d rows to %s", row_count, silver_path)
    return row_count


def rebuild_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Overwrite the product, customer and hourly tables under `gold_path` from the same silver snapshot."""
    validate_no_path_overlap(
        spark, silver_path, *(f"{gold_path}/{name}" for name in GOLD_TABLES)
    )
    silver = read_table(spark, silver_path, table_format)
    tables = {
        "product_metrics": product_metrics(silver),
        "customer_metrics": customer_metrics(silver),
        # At most 24 rows. Writing a single file preserves the sort order for every reader.
        "hourly_metrics": hourly_metrics(silver)
        .repartition(1)
        .sortWithinPartitions("order_hour_of_day"),
    }
    writes = [
        partial(table_overwrite, df, f"{gold_path}/{name}", table_format)
        for name, df in tables.items()
    ]
    # Two distinct counts in one aggregation expand each input row into two.
    with limit_task_size(spark, 2 * silver.count()):
        run_concurrently(spark, *writes)
    log.info("Wrote %s to %s", ", ".join(tables), gold_path)


def rebuild_quality(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quality_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Overwrite the quality table and return it. A FAILED status is recorded but does not fail the job."""
    validate_no_path_overlap(spark, bronze_path, silver_path, quality_path)
    bronze = read_bronze(spark, bronze_path, table_format)
    silver = read_table(spark, silver_path, table_format)
    return _store(quality_metrics(bronze, silver), quality_path, table_format)


def rebuild_layers(
    spark: SparkSession, lake: Lake, arrival: Sequence[str] = INGESTION_ORDER
) -> None:
    """Overwrite silver, gold and quality. Quality and silver use the same bronze snapshot, even if bronze grows."""
    validate_no_path_overlap(spark, lake.bronze, lake.silver, lake.gold, lake.quality)
    bronze = read_bronze(spark, lake.bronze, lake.table_format)
    silver = _write_silver(bronze, arrival, lake.silver, lake.table_format)
    run_concurrently(
        spark,
        partial(rebuild_gold, spark, lake.silver, lake.gold, lake.table_format),
        partial(
            table_overwrite,
            quality_metrics(bronze, silver),
            lake.quality,
            lake.table_format,
        ),
    )


def update_quality_history(
    spark: SparkSession,
    bronze_path: str,
    history_path: str,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Upsert the quality metrics for each ingestion date and return the history.

    Rows for dates that have since expired from bronze are retained.
    """
    bronze = read_bronze(spark, bronze_path, table_format)
    daily_metrics = daily_quality(bronze, clean_silver(bronze))
    history = BatchTable(
        spark, history_path, daily_metrics.schema, key=["ingestion_date"]
    )
    history.upsert(daily_metrics, history.next_batch())
    return history.read()


def _write_silver(
    bronze: DataFrame, arrival: Sequence[str], path: str, table_format: str
) -> DataFrame:
    with limit_task_size(bronze.sparkSession):
        return _store(
            clean_silver_clustered_by_order(bronze, arrival), path, table_format
        )


def _store(rows: DataFrame, path: str, table_format: str) -> DataFrame:
    table_overwrite(rows, path, table_format)
    return read_table(rows.sparkSession, path, table_format, rows.schema)
