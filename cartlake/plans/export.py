"""Export the gold and quality tables as CSV for use in spreadsheets."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.numbers import row_checksum, sum_or_zero
from cartlake.plans.lake import GOLD_TABLES, QUALITY_TABLE, Lake
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import CSV_DIALECT, csv_export
from cartlake.sources.folders import union_by_name
from cartlake.sources.tables import validate_no_path_overlap

log = logging.getLogger(__name__)


class ExportMismatchError(RuntimeError):
    """Raised when the rows read back from an export do not match the source table."""


def export_tables(
    spark: SparkSession, lake: Lake, export_root: str, single_file: bool = False
) -> DataFrame:
    """Overwrite one CSV directory per table under `export_root` and verify each against its source.

    Returns one summary row per table, computed from the exported files: header details, file count,
    row count and a control total that recipients can use to reconcile their import.
    """
    export_jobs = [
        partial(_export_table, spark, lake, name, f"{export_root}/{name}", single_file)
        for name in (*GOLD_TABLES, QUALITY_TABLE)
    ]
    return union_by_name(run_concurrently(spark, *export_jobs))


def _export_table(
    spark: SparkSession, lake: Lake, name: str, path: str, single_file: bool
) -> DataFrame:
    validate_no_path_overlap(spark, lake.report_path(name), path)
    table = lake.report_table(spark, name)
    csv_export(table, path, single_file)
    # With `enforceSchema=False`, the read fails unless the header matches the table's column names.
    exported = spark.read.csv(
        path, schema=table.schema, enforceSchema=False, **CSV_DIALECT
    )
    verify_same_rows(table, exported, path)
    log.info("Exported %s to %s", name, path)
    return exported.agg(
        F.lit(name).alias("table_name"),
        F.lit(exported.columns[0]).alias("first_column"),
        F.lit(len(exported.inputFiles())).alias("file_count"),
        F.lit(len(exported.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        sum_or_zero("metric_value" if name == QUALITY_TABLE else "total_orders").alias(
            "control_total"
        ),
    )


def verify_same_rows(table: DataFrame, exported: DataFrame, path: str) -> None:
    """Verify that the summed row hashes of the table and its export match, using one scan of each and no join."""
    row_hash = row_checksum(*table.columns)
    signed_hashes = table.select(row_hash.alias("hash")).union(
        exported.select(-row_hash)
    )
    if signed_hashes.agg(sum_or_zero("hash")).first()[0] != 0:
        raise ExportMismatchError(f"The files in {path} differ from their table")
