"""Publish the CSV exports to the order topic, one keyed JSON message per cart line."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.numbers import row_checksum, sum_or_zero
from cartlake.operators.events import build_events_from_exports
from cartlake.operators.messages import encode_events
from cartlake.schema import ORDER, ORDER_LINE
from cartlake.sizing import limit_task_size
from cartlake.sources.csv_files import read_csv
from cartlake.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of rows read from each export and of messages published."""

    orders: int
    order_lines: int
    messages: int


def publish_exports(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    topic: Topic,
    limit: int | None = None,
) -> PublishReport:
    """Join the exports and publish their events, or the first `limit` of them, without validation.

    Publishing to a folder topic is idempotent: exports it has already received are skipped.
    If any line differs, the exports are republished in full and the events are deduplicated in silver.
    """
    orders = read_csv(spark, orders_path, ORDER)
    lines = read_csv(spark, lines_path, ORDER_LINE)
    order_count, line_count, digest = _fingerprint_exports(
        spark, orders_path, lines_path
    )
    # A message is ten times the size of its CSV line, and a folder topic sorts all messages within a task.
    with limit_task_size(spark, line_count):
        message_count = topic.publish(
            encode_events(build_events_from_exports(lines, orders, limit)),
            f"exports-{digest}-{limit or 'all'}",
        )
    report = PublishReport(order_count, line_count, message_count)
    log.info("Published %s", report)
    return report


def _fingerprint_exports(
    spark: SparkSession, orders_path: str, lines_path: str
) -> tuple[int, int, str]:
    """Return each export's row count and a combined, path-independent content hash, without parsing the CSV."""

    def get_file_stats(path: str, is_orders: bool) -> DataFrame:
        by_file = spark.read.text(path).groupBy("_metadata.file_path")
        row_count = F.greatest(F.count_if(F.trim("value") != "") - 1, F.lit(0)).alias(
            "rows"
        )
        return by_file.agg(
            F.lit(is_orders).alias("is_orders"),
            row_count,
            F.sum(row_checksum("value")).alias("hash"),
        )

    file_stats = get_file_stats(orders_path, True).union(
        get_file_stats(lines_path, False)
    )
    order_count_expr = sum_or_zero(F.when(F.col("is_orders"), F.col("rows")))
    order_count, total_count, digest = file_stats.agg(
        order_count_expr, sum_or_zero("rows"), sum_or_zero("hash")
    ).first()
    return order_count, total_count - order_count, f"{int(digest) % 2**64:016x}"
