"""Compact the bronze stream's small files into a few large files per ingestion date partition."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.dates import utc_date
from cartlake.schema import BRONZE
from cartlake.sources.location import Location
from cartlake.sources.tables import (
    VERSIONS_DIR,
    finish_swap,
    staging_folder,
    swap_table,
)
from cartlake.workspace import materialize, release

log = logging.getLogger(__name__)

_COMPACTED_SCHEMA = (
    StructType(list(BRONZE)).add("source_file", "string").add("ingestion_date", "date")
)
_LINEAGE_COLUMNS = ["ingestion_date", "source_file"]


class CompactionError(RuntimeError):
    """Raised when per-partition row counts differ between the compacted files and their inputs."""


class CompactedBronze:
    """A plain Parquet copy of bronze, partitioned by `ingestion_date` and readable by any bronze consumer.

    Each row records its source file, so every partition tracks which files it already contains.
    Processed files can be kept in or deleted from the source. A partition is replaced only after
    the row count of its new files is validated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def read(self) -> DataFrame:
        """Read all compacted rows. Filtering on `ingestion_date` enables partition pruning."""
        return self._scan(self._root).drop("source_file")

    def compact(self, bronze: DataFrame) -> list[date]:
        """Merge unprocessed files from the `bronze` file scan into their partitions and return the affected dates."""
        for pending_swap in (self._root / VERSIONS_DIR).names("*/_*"):
            finish_swap(self._root / pending_swap.partition("/")[0])
        file_id = F.concat_ws(
            "@",
            "_metadata.file_path",
            F.unix_millis("_metadata.file_modification_time"),
        )
        date_col = F.col("ingestion_date")
        source = bronze.select(
            *BRONZE.names, file_id, utc_date("ingestion_timestamp")
        ).toDF(*_COMPACTED_SCHEMA.names)
        compacted = self._scan(self._root)

        processed_files = compacted.select(_LINEAGE_COLUMNS).distinct()
        new_files = materialize(
            source.groupBy(_LINEAGE_COLUMNS)
            .count()
            .join(processed_files, _LINEAGE_COLUMNS, "left_anti")
        )
        expected_counts = dict(new_files.groupBy(date_col).sum("count").collect())
        affected_dates = sorted(expected_counts)
        if affected_dates:
            recent = source.filter(
                F.col("ingestion_timestamp")
                >= datetime.combine(affected_dates[0], time(), UTC)
            )
            incoming = recent.join(new_files, _LINEAGE_COLUMNS, "left_semi")
            existing = compacted.filter(date_col.isin(affected_dates))
            for partition_date, count in existing.groupBy(date_col).count().collect():
                expected_counts[partition_date] += count
            self._replace_days(existing.unionByName(incoming), expected_counts)
            log.info("Compacted %d days into %s", len(affected_dates), self._root.path)
        release(new_files)
        return affected_dates

    def _replace_days(self, df: DataFrame, expected_counts: dict[date, int]) -> None:
        with staging_folder(self._root) as staging:
            output_dir = staging / "days"
            # Rebalance so that a small date partition is written by one task and a large one by several.
            df.hint("rebalance", "ingestion_date").write.partitionBy(
                "ingestion_date"
            ).parquet(output_dir.path)
            if (
                dict(self._scan(output_dir).groupBy("ingestion_date").count().collect())
                != expected_counts
            ):
                raise CompactionError(
                    "The new files lost or repeated rows, and replace nothing"
                )
            for partition_name in (
                f"ingestion_date={day}" for day in sorted(expected_counts)
            ):
                swap_table(output_dir / partition_name, self._root / partition_name)

    def _scan(self, folder: Location) -> DataFrame:
        if not folder.count("ingestion_date=*"):
            return self._spark.createDataFrame([], _COMPACTED_SCHEMA).limit(0)
        return self._spark.read.schema(_COMPACTED_SCHEMA).parquet(folder.path)
