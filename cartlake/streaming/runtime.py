"""Trigger, checkpoint and state store configuration shared by all streaming queries."""

import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.session import TIMESTAMP_PUSHDOWN_SETTINGS, is_local, session_settings
from cartlake.sources.tables import DEFAULT_FORMAT

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]

DEFAULT_TRIGGER: Trigger = {"processingTime": "10 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Per-event state must be stored on disk. Changelog checkpointing uploads only the rows that a batch changed.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents one query's temporary session settings from leaking into a query started by another thread.
_START_LOCK = threading.Lock()


def stream_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    table_format: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Append a stream to a table. The sink's commit log guarantees exactly-once writes."""
    writer = (
        rows.writeStream.format(table_format).outputMode("append").option("path", path)
    )
    return _start(rows.sparkSession, writer, checkpoint, trigger, large_state=False)


def stream_batches(
    rows: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    large_state: bool = False,
) -> StreamingQuery:
    """Call `handle` with each micro-batch's new or updated rows. A batch is replayed after a failure."""
    writer = rows.writeStream.outputMode("update").foreachBatch(handle)
    return _start(rows.sparkSession, writer, checkpoint, trigger, large_state)


class StreamingPipeline:
    """Manages stages of queries, each reading an upstream stage's output, like a single `StreamingQuery`.

    Long-running queries all run concurrently. With `availableNow`, each stage starts after the previous one ends.
    """

    def __init__(
        self,
        stages: Iterable[Iterable[Callable[[Trigger], StreamingQuery]]],
        trigger: Trigger,
    ):
        self._waiting = list(stages)
        self._trigger = trigger
        self.queries: list[StreamingQuery] = []
        self._start_stage()
        while self._waiting and not trigger.get("availableNow"):
            self._start_stage()

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while (
                running := [
                    query for query in self.queries if not query.awaitTermination(1)
                ]
            ) or self._waiting:
                if not running:
                    self._start_stage()
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until every running query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries and discard pending stages."""
        self._waiting.clear()
        for query in self.queries:
            query.stop()

    def _start_stage(self) -> None:
        for start_query in self._waiting.pop(0):
            self.queries.append(start_query(self._trigger))


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    large_state: bool,
) -> StreamingQuery:
    """Start a query, temporarily applying defaults for unset settings while it copies the session config."""
    defaults = TIMESTAMP_PUSHDOWN_SETTINGS | (
        ROCKSDB_STATE_SETTINGS if large_state else {}
    )
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with session_settings(spark, missing_settings):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
