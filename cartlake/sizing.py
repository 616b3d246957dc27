"""Bound task sizes so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. An order line takes a few bytes on disk but over a hundred in a sort or
hash table, so with the default settings tasks exceed their memory and spill.
"""

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from cartlake.session import session_settings

ROWS_PER_TASK, MIN_ROWS_PER_TASK = 500_000, 20_000
TASK_BYTES = 8 << 20

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def task_count(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks: one per core, adjusted to stay within the minimum and maximum rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(max(1, rows / ROWS_PER_TASK, min(cores, rows / MIN_ROWS_PER_TASK)))


def limit_task_size(
    spark: SparkSession, rows: float = 0
) -> AbstractContextManager[None]:
    """Return a context manager that caps input partition, shuffle partition and Parquet row group sizes.

    Smaller sizes already set on the session are preserved. `rows` is the estimated row count of the largest shuffle.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES // 2,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        # A reader cannot split a row group.
        "parquet.block.size": TASK_BYTES // 2,
    }
    settings = {
        name: min(size, _parse_bytes(spark.conf.get(name, None) or str(size)))
        for name, size in limits.items()
    }
    partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings[_INITIAL_PARTITIONS_SETTING] = max(
        partitions, math.ceil(rows / ROWS_PER_TASK)
    )
    return session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)
