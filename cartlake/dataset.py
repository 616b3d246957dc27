"""Loaders for a data directory of input tables stored as `NAME.parquet`, each a file or a directory of files.

Every function in a `queries` module takes such a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake import schema
from cartlake.operators.cleaning import clean_silver_clustered_by_order, clean_silver
from cartlake.sources.tables import read_table_stream

TABLE_SCHEMAS = {
    "bronze_orders": schema.BRONZE,
    "order_messages": schema.MESSAGE,
    "source_orders": schema.ORDER_EXPORT,
    "source_order_lines": schema.ORDER_LINE,
    "inbox_files": schema.INBOX_FILE,
    "products": schema.PRODUCT,
    "aisles": schema.AISLE,
    "departments": schema.DEPARTMENT,
    "erasure_requests": schema.ERASURE_REQUEST,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a file stream."""
    return read_table_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver events on the fly from the directory's bronze table."""
    return clean_silver(load(spark, data_dir, "bronze_orders"))


def load_silver_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver events clustered by order, for jobs that process whole orders."""
    return clean_silver_clustered_by_order(load(spark, data_dir, "bronze_orders"))
