"""Streaming upserts from the topic into silver, and the change feed consumed by the live gold tables."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import zip_longest
from typing import NamedTuple, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from cartlake.functions.rules import is_valid, satisfies_rules
from cartlake.operators.cleaning import stamp
from cartlake.operators.messages import decode_events
from cartlake.schema import EVENT, EVENT_ATTRIBUTES, EVENT_FIELDS, EVENT_KEY, SEND_ORDER
from cartlake.session import run_concurrently
from cartlake.sources.batch_table import BatchTable
from cartlake.streaming.runtime import (
    DEFAULT_TRIGGER,
    StreamingPipeline,
    Trigger,
    stream_batches,
)
from cartlake.streaming.state import BatchFeed, lookup_existing_rows

_PUBLIC_COLUMNS = (*EVENT_FIELDS, "msg_timestamp")

# `merged_at` is the timestamp of the batch that wrote the row; `known_since` is that of its key's first batch.
_TIMESTAMP_COLUMNS = ("msg_timestamp", "merged_at", "known_since")
_STORAGE_SCHEMA = StructType(
    [*EVENT, *(StructField(name, TimestampType()) for name in _TIMESTAMP_COLUMNS)]
)


class SilverBatch(NamedTuple):
    """A batch's rows, each with a `change` of 1 (insert) or -1 (retraction), and the resulting silver snapshot."""

    id: int
    changes: DataFrame
    silver: DataFrame


class SilverBatchConsumer(Protocol):
    """A small table that the silver query updates directly in each batch."""

    table: BatchTable | BatchFeed

    def apply(self, batch: SilverBatch) -> None:
        """Apply one batch, writing `table` last. The same batch is replayed after a failure."""


@runtime_checkable
class ChangeFeedConsumer(Protocol):
    """A table with large state, maintained by its own streaming queries that read the `SilverChangeFeed`."""

    def streams(self) -> list[Callable[[Trigger], StreamingQuery]]:
        """Return the functions that start the streaming queries, ordered from upstream to downstream."""


class SilverChangeFeed:
    """Change feed of all rows inserted into or retracted from live silver."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType([_STORAGE_SCHEMA[name] for name in _PUBLIC_COLUMNS]).add(
            "change", "integer"
        )
        self.table = BatchFeed(spark, f"{root}/changes", schema)

    def apply(self, batch: SilverBatch) -> None:
        """Append the batch's changes to the feed."""
        self.table.append(batch.changes, batch.id)


class LiveSilver:
    """Deduplicates events, keeping the earliest-sent record per key if it is valid, regardless of arrival order.

    The earliest record so far is held in streaming state, so a batch costs one lookup per key and duplicates
    are pre-aggregated before the shuffle. Replays can arrive at any time, so the state never expires.
    A single query feeds any number of `consumers`, which share that state. A consumer added later is
    backfilled from the full silver table. Once a `ChangeFeedConsumer` has been registered, the change feed
    is always written, so that consumer can be omitted from a run and catch up later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        consumers: Sequence[SilverBatchConsumer | ChangeFeedConsumer] = (),
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._readers = [
            consumer
            for consumer in consumers
            if isinstance(consumer, ChangeFeedConsumer)
        ]
        self._followers = [
            consumer for consumer in consumers if consumer not in self._readers
        ]
        if (
            change_feed := SilverChangeFeed(spark, root)
        ).table.exists() or self._readers:
            self._followers.append(change_feed)
        self.table = BatchTable(spark, f"{root}/silver", _STORAGE_SCHEMA, key=EVENT_KEY)

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingPipeline:
        """Start the silver upsert and its downstream queries, resuming from their checkpoints."""
        start_silver = partial(
            stream_batches,
            _earliest_event_updates(messages),
            self._merge,
            self._checkpoint,
            large_state=True,
        )
        downstream_stages = zip_longest(
            *(consumer.streams() for consumer in self._readers)
        )
        return StreamingPipeline(
            [[start_silver], *(filter(None, stage) for stage in downstream_stages)],
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the valid, deduplicated events with their send times."""
        return self.table.read().select(*_PUBLIC_COLUMNS)

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates, batch_id, deleted=~is_valid())
        if not self._followers:
            return
        stored_updates = self.table.read_batch(batch_id, with_deleted=True)
        superseded = lookup_existing_rows(
            self.table, stored_updates, list(EVENT_KEY), batch_id, "merged_at"
        )
        inserts = stored_updates.filter(is_valid()).select(
            *_PUBLIC_COLUMNS, F.lit(1).alias("change")
        )
        retractions = superseded.select(*_PUBLIC_COLUMNS, F.lit(-1).alias("change"))
        batch = SilverBatch(batch_id, inserts.unionByName(retractions), self.read())
        run_concurrently(
            self.table.spark,
            *(
                partial(_apply_to_consumer, consumer, batch)
                for consumer in self._followers
            ),
        )


def _apply_to_consumer(follower: SilverBatchConsumer, batch: SilverBatch) -> None:
    last_batch_id = follower.table.last_batch()
    if last_batch_id is None:
        follower.apply(
            batch._replace(changes=batch.silver.withColumn("change", F.lit(1)))
        )
    elif last_batch_id == batch.id - 1:
        follower.apply(batch)
    elif last_batch_id != batch.id:
        raise ValueError(
            f"{type(follower).__name__} stopped at batch {last_batch_id} and cannot go on at batch {batch.id}. "
            "Give it a new folder, and it will start from all of silver."
        )


def _earliest_event_updates(messages: DataFrame) -> DataFrame:
    """Return a stream of updates to the earliest-sent record per key. `known_since` is null for a new key.

    Batches are identified by their timestamp, which Spark stores in the checkpoint and reuses on retry.
    """
    events = stamp(
        decode_events(messages, keep=SEND_ORDER).filter(satisfies_rules(*EVENT_KEY)),
        "merged_at",
    )
    spans_multiple_batches = F.min("merged_at") < F.max("merged_at")
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            F.min(F.struct(*SEND_ORDER, "merged_at", *EVENT_ATTRIBUTES)).alias(
                "winner"
            ),
            F.when(spans_multiple_batches, F.min("merged_at")).alias("known_since"),
        )
        .select(*EVENT_KEY, "winner.*", "known_since")
        .filter(F.col("merged_at") == F.current_timestamp())
    )
