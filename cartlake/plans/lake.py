"""Table paths for a lakehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.tables import DEFAULT_FORMAT, read_table

GOLD_TABLES = ("product_metrics", "customer_metrics", "hourly_metrics")
QUALITY_TABLE = "quality_metrics"


@dataclass(frozen=True)
class Lake:
    """The standard directory layout under `root`. `external_bronze` overrides the bronze table path."""

    root: str
    table_format: str = DEFAULT_FORMAT
    external_bronze: str | None = None

    @property
    def bronze(self) -> str:
        return self.external_bronze or f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def quality(self) -> str:
        return f"{self.root}/{QUALITY_TABLE}"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/bronze"

    def report_path(self, name: str) -> str:
        """Return the path of a gold table or the quality table."""
        return self.quality if name == QUALITY_TABLE else f"{self.gold}/{name}"

    def report_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the current contents of a gold table or the quality table."""
        return read_table(spark, self.report_path(name), self.table_format)
