"""Run a set of queries against a full table in size-limited blocks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from cartlake.llm.corpus import chunk_by_size
from cartlake.session import session_settings
from cartlake.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    release,
    create_scratch_folder,
)

QUERIES_PER_FETCH = 20_000


def run_queries_in_blocks(
    queries: DataFrame,
    size_fn: Callable[[Row], int],
    limit: int,
    run: Callable[[list[Row]], DataFrame],
    schema: str,
) -> DataFrame:
    """Split queries into blocks of total size `limit`, call `run` on each, and return the materialized results.

    Queries are streamed from a scratch table one partition at a time, so their number is not limited by
    driver memory, and `run` can safely broadcast its block.
    """
    spark = queries.sparkSession
    staged_queries = materialize(queries)
    results_path = create_scratch_folder(spark, "answers")
    num_partitions = staged_queries.count() // QUERIES_PER_FETCH + 1
    for block in chunk_by_size(
        staged_queries.coalesce(num_partitions).toLocalIterator(), size_fn, limit
    ):
        with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            run(block).write.mode("append").parquet(results_path)
    release(staged_queries)
    return spark.read.schema(schema).parquet(results_path)
