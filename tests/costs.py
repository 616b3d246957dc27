"""Measure the cost of a workload using the Spark session's stage metrics."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ShuffleMetrics:
    shuffled_rows: int
    most_rows_per_task: float
    shuffled_bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run `action` and return its shuffle write totals and the highest per-stage mean of shuffle rows read per task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def shop(
    spark: SparkSession, orders: int, size: int, products: int, customers: int
) -> DataFrame:
    """Generate valid bronze rows with `size` line items per order and uniformly distributed products."""
    return spark.range(orders * size, numPartitions=4).selectExpr(
        f"id div {size} AS order_id",
        f"id div {size} % {customers} AS user_id",
        f"pmod(xxhash64(id), {products}) AS product_id",
        f"int(id div {size * customers} + 1) AS order_number",
        "1 AS order_dow",
        f"int(id div {size} % 24) AS order_hour_of_day",
        "7d AS days_since_prior_order",
        f"int(id % {size} + 1) AS add_to_cart_order",
        "int(id % 2) AS reordered",
        "timestamp_seconds(0) AS ingestion_timestamp",
    )
