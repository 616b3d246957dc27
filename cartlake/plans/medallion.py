"""The end-to-end pipeline in one job: CSV exports, topic, bronze, silver, gold, quality and CSV reports."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.export import export_tables
from cartlake.plans.lake import Lake
from cartlake.plans.publish import publish_exports
from cartlake.plans.rebuild import rebuild_layers
from cartlake.sources.topic import open_topic
from cartlake.streaming.bronze import bronze_ingest
from cartlake.streaming.runtime import AVAILABLE_NOW_TRIGGER


def run_medallion(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    lake: Lake,
    topic_address: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Run the pipeline from source exports to CSV reports, and return a summary of the exported reports.

    Uses the lake's topic unless `topic_address` is set, in which case bronze also ingests other producers' messages.
    The job is safe to interrupt and rerun: a folder topic skips exports it has already received, the
    checkpoint makes bronze ingestion exactly-once, and all later steps overwrite their output. Conflicting
    duplicates resolve to the lowest values, so a corrected export requires a new lake and topic.
    """
    topic = open_topic(topic_address or lake.topic)
    publish_exports(spark, orders_path, lines_path, topic)
    bronze_ingest(
        topic.stream(spark),
        lake.bronze,
        lake.bronze_checkpoint,
        AVAILABLE_NOW_TRIGGER,
        table_format=lake.table_format,
    ).awaitTermination()
    # Exports are unordered, so deduplication must not depend on which micro-batch a record landed in.
    rebuild_layers(spark, lake, arrival=())
    return export_tables(spark, lake, lake.exports, single_file)
