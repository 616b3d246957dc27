"""Source scans over a data folder (see `cartlake.dataset`)."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.dataset import load
from cartlake.schema import ORDER
from cartlake.sources.inbox import ORDERS_FOLDER, read_drop_folder


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all orders in the orders drop folder as typed rows with their source file path."""
    return read_drop_folder(load(spark, data_dir, "inbox_files"), ORDERS_FOLDER, ORDER)
