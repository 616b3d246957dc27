"""Incrementally update silver and the product metrics, with the same results as a full rebuild."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import reorder_rate, row_checksum
from cartlake.functions.rules import is_valid, satisfies_rules
from cartlake.operators.cleaning import INGESTION_ORDER, dedup_events
from cartlake.operators.messages import decode_events
from cartlake.schema import BRONZE, EVENT, EVENT_FIELDS, EVENT_KEY, SEND_ORDER
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.folders import union_by_name
from cartlake.sources.location import Location
from cartlake.workspace import materialize, release

log = logging.getLogger(__name__)

_PRODUCT_COUNT_COLUMNS = (
    "total_orders",
    "unique_users",
    "total_reorders",
    "total_product_events",
)
_PRODUCT_METRICS_SCHEMA = """
    product_id bigint, total_orders bigint, unique_users bigint, total_reorders bigint,
    total_product_events bigint, reorder_rate double, inserted_month date, updated_month date,
    increments array<struct<
        month: date, total_orders: bigint, unique_users: bigint, total_reorders: bigint, total_product_events: bigint
    >>
"""


class IncrementalSilver:
    """An insert-only silver table that keeps the first record to arrive for each event key.

    Invalid first records are also stored, so that later duplicates are rejected, but are filtered out on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            StructType(list(EVENT))
            .add("origin", "string")
            .add("arrived_at", "timestamp")
        )
        self.first_copies = BatchTable(spark, path, schema)

    def read(self) -> DataFrame:
        """Return the valid events with their `origin` (bronze or topic)."""
        return (
            self.first_copies.read().filter(is_valid()).select(*EVENT_FIELDS, "origin")
        )

    def merge_bronze(self, bronze: DataFrame) -> None:
        """Insert the earliest ingested record for each key not yet in the table."""
        self._merge(bronze, INGESTION_ORDER, "bronze")

    def merge_messages(self, messages: DataFrame) -> None:
        """Insert the earliest sent record for each key not yet in the table."""
        self._merge(decode_events(messages, keep=SEND_ORDER), SEND_ORDER, "topic")

    def _merge(self, events: DataFrame, order_by: Sequence[str], origin: str) -> None:
        deduplicated = dedup_events(
            events.filter(satisfies_rules(*EVENT_KEY)), order_by
        )
        if self.first_copies.last_batch() is not None:
            deduplicated = _anti_join_history(
                deduplicated, self.first_copies.read(), list(EVENT_KEY)
            )
        new_events = deduplicated.withColumns(
            {"origin": F.lit(origin), "arrived_at": F.col(order_by[0])}
        )
        self.first_copies.append(new_events, self.first_copies.next_batch())


class DeduplicatedEvents:
    """Stores the earliest ingested record per event key, valid or not, regardless of the order of loads."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, BRONZE, key=EVENT_KEY)

    def silver(self) -> DataFrame:
        """Return the deduplicated events that pass validation."""
        return self._table.read().filter(is_valid())

    def offer(self, bronze: DataFrame) -> None:
        """Idempotently upsert rows that have a new key or precede the stored record for their key."""
        deduplicated = dedup_events(
            bronze.select(*BRONZE.names).filter(satisfies_rules(*EVENT_KEY))
        )
        if self._table.last_batch() is not None:
            deduplicated = materialize(deduplicated)
            existing = materialize(
                self._table.read(matching=deduplicated.select(*EVENT_KEY))
            )
            deduplicated = dedup_events(deduplicated.union(existing)).subtract(existing)
        self._table.upsert(deduplicated, self._table.next_batch())


class ProcessedMonthLog:
    """Tracks the UTC months of bronze that a job has processed, each with a digest of its rows at the time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def pending(self, bronze: DataFrame) -> dict[date, str]:
        """Return the first new or changed month and all later months, in order, mapped to their digests.

        This also detects late-arriving rows with timestamps at or before those already processed.
        A month that is no longer in bronze still counts as processed.
        """
        checksum = F.hex(F.xxhash64(F.count("*"), F.sum(row_checksum(*BRONZE.names))))
        entries = (name.split("_") for name in self._folder.names("[0-9]*"))
        processed = {
            date.fromisoformat(month): (int(seq_num), digest)
            for seq_num, month, digest in entries
        }
        digests = {month: digest for month, (_, digest) in processed.items()}
        months = sorted(
            (
                digests
                | dict(bronze.groupBy(ingestion_month()).agg(checksum).collect())
            ).items()
        )
        prev_seq_num = -1
        for index, (month, current_digest) in enumerate(months):
            seq_num, recorded_digest = processed.get(month, (-1, None))
            if recorded_digest != current_digest or seq_num < prev_seq_num:
                return dict(months[index:])
            prev_seq_num = seq_num
        return {}

    def record(self, month: date, digest: str) -> None:
        """Mark a month as processed."""
        (self._folder / f"{self._folder.count('[0-9]*'):08}_{month}_{digest}").touch()


def ingestion_month() -> Column:
    """Return the first day of the UTC month in which a row was ingested."""
    return F.trunc(utc_date("ingestion_timestamp"), "month").alias("month")


def ingested_since(day: date) -> Column:
    """Return a predicate for rows ingested on or after `day` (UTC). It is pushed down to skip older files."""
    return F.col("ingestion_timestamp") >= datetime.combine(day, time(), UTC)


def get_new_keys_since(silver: DataFrame, since: date, key: list[str]) -> DataFrame:
    """The values of `key` that silver has had only `since` a day, each with its first `ingestion_timestamp`."""
    first_seen = F.min("ingestion_timestamp").alias("ingestion_timestamp")
    recent = silver.filter(ingested_since(since)).groupBy(key).agg(first_seen)
    history = silver.filter(~ingested_since(since))
    return recent if history.isEmpty() else _anti_join_history(recent, history, key)


class IncrementalProductMetrics:
    """The gold product table, updated from bronze in increments of one UTC calendar month.

    Each product row stores its monthly increments. This lets a month be reprocessed when it gains rows
    or an earlier month changes, so the table always matches a full rebuild.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._first_copies = DeduplicatedEvents(spark, f"{root}/first_copies")
        self._months = ProcessedMonthLog(spark, f"{root}/applied_months")
        self.products = BatchTable(
            spark,
            f"{root}/product_metrics",
            _PRODUCT_METRICS_SCHEMA,
            key=["product_id"],
        )

    def read(self) -> DataFrame:
        """Return the product metrics, with the months in which each row was inserted and last updated."""
        return self.products.read().drop("increments")

    def refresh(self, bronze: DataFrame) -> int:
        """Apply new or changed bronze months and return the number of months processed."""
        pending = self._months.pending(bronze)
        if pending:
            self._first_copies.offer(bronze.filter(ingested_since(min(pending))))
            increments = materialize(self._increments(min(pending)))
            for month, digest in pending.items():
                self._apply(increments.filter(F.col("month") == month), month)
                self._months.record(month, digest)
            release(increments)
        log.info("Applied %d increments", len(pending))
        return len(pending)

    def _increments(self, since: date) -> DataFrame:
        """Compute monthly increments per product. Orders and customers count only in their first month for it."""
        silver = self._first_copies.silver()
        lines = silver.filter(ingested_since(since)).selectExpr(
            "product_id",
            "ingestion_timestamp",
            "reordered AS total_reorders",
            "1 AS total_product_events",
        )
        orders = get_new_keys_since(
            silver, since, ["product_id", "order_id"]
        ).withColumn("total_orders", F.lit(1))
        users = get_new_keys_since(silver, since, ["product_id", "user_id"]).withColumn(
            "unique_users", F.lit(1)
        )
        by_month = union_by_name([lines, orders, users]).groupBy(
            "product_id", ingestion_month()
        )
        return by_month.agg(
            *(F.sum(name).alias(name) for name in _PRODUCT_COUNT_COLUMNS)
        )

    def _apply(self, increment: DataFrame, month: date) -> None:
        """Upsert one month's increment, replacing any previous increment for that month."""
        existing = self.products.read().select("product_id", F.inline("increments"))
        is_target_month = F.col("month") == month
        retracted = existing.filter(is_target_month).select("product_id", "month")
        nonempty_increment = F.when(
            F.col("total_product_events") > 0,
            F.struct("month", *_PRODUCT_COUNT_COLUMNS),
        )
        changed = (
            union_by_name([increment, retracted, existing.filter(~is_target_month)])
            .groupBy("product_id")
            .agg(
                *(F.sum(name).alias(name) for name in _PRODUCT_COUNT_COLUMNS),
                F.min(nonempty_increment["month"]).alias("inserted_month"),
                F.max(nonempty_increment["month"]).alias("updated_month"),
                F.collect_list(nonempty_increment).alias("increments"),
                F.bool_or(is_target_month).alias("is_changed"),
            )
            .filter("is_changed")
            .select("*", reorder_rate("total_product_events"))
        )
        self.products.upsert(
            changed, self.products.next_batch(), deleted=F.size("increments") == 0
        )


def _anti_join_history(
    incoming: DataFrame, history: DataFrame, key: list[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the much larger history.

    A plain anti join would shuffle the history. Semi-joining it with the materialized incoming rows first
    needs only a scan, provided they are small enough to broadcast.
    """
    incoming = materialize(incoming)
    return incoming.join(history.join(incoming, key, "left_semi"), key, "left_anti")
