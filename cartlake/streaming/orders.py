"""Streams that assemble orders by sessionizing line messages or joining order and order-line files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.functions.dates import period_number
from cartlake.functions.rules import is_valid
from cartlake.operators.events import join_order_lines
from cartlake.operators.messages import decode_events
from cartlake.schema import EVENT, ORDER, ORDER_LINE
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.folders import union_by_name
from cartlake.sources.inbox import (
    ORDER_LINES_FOLDER,
    ORDERS_FOLDER,
    filter_csv_files,
    parse_csv_files,
)
from cartlake.streaming.runtime import DEFAULT_TRIGGER, Trigger, stream_batches
from cartlake.streaming.state import lookup_existing_rows, with_known_keys
from cartlake.workspace import materialize, release


class OrderSessionizer:
    """Groups each order's valid events into sessions, split at gaps longer than `gap_seconds`.

    Spark's session windows close at the watermark, but here an arbitrarily late message can extend a session
    or merge two. Sessions are therefore stored in a table, and each batch is merged into its orders' sessions.
    Streaming state tracks when each order was first seen, so that only previously seen orders are looked up.
    """

    _SCHEMA = """
        order_id bigint, first_seen timestamp, last_seen timestamp, user_id bigint, messages bigint,
        lines array<struct<add_to_cart_order: int, product_id: bigint>>, arrived_at timestamp
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 1800):
        self._checkpoint = f"{root}/checkpoint"
        self._gap_seconds = gap_seconds
        self.table = BatchTable(
            spark, f"{root}/bursts", self._SCHEMA, key=["order_id", "first_seen"]
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start sessionizing messages, resuming from the checkpoint."""
        events = decode_events(messages, keep=["msg_timestamp"]).filter(is_valid())
        rows = with_known_keys(events, "order_id")
        return stream_batches(
            rows, self._merge, self._checkpoint, trigger, large_state=True
        )

    def read(self) -> DataFrame:
        """Return one row per session, with the product IDs of its distinct lines in cart order."""
        line_columns = {
            "line_count": F.size("lines").cast("long"),
            "product_ids": F.col("lines.product_id"),
        }
        return self.table.read().withColumns(line_columns).drop("lines", "arrived_at")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # Pre-aggregate into buckets of `gap_seconds`, since events in the same bucket always share a session.
        partial_sessions = (
            batch_df.filter(F.col("known_since").isNull())
            .groupBy(
                "order_id",
                "arrived_at",
                period_number("msg_timestamp", self._gap_seconds).alias("period"),
            )
            .agg(
                F.min("msg_timestamp").alias("first_seen"),
                F.max("msg_timestamp").alias("last_seen"),
                F.min("user_id").alias("user_id"),
                F.count("*").alias("messages"),
                F.collect_set(F.struct("add_to_cart_order", "product_id")).alias(
                    "lines"
                ),
            )
            .drop("period")
        )
        stored = lookup_existing_rows(
            self.table, batch_df, ["order_id"], batch_id, "arrived_at"
        )
        sessions = self._join_pieces(
            union_by_name(
                [partial_sessions, stored.withColumn("stored_as", F.col("first_seen"))]
            )
        )
        # Delete the old key of any stored session whose start changed or that was merged into another.
        exploded = sessions.withColumn(
            "start", F.explode(F.array_union("stored_as", F.array("first_seen")))
        )
        changes = exploded.withColumns(
            {
                "first_seen": F.col("start"),
                "lines": F.when(exploded.start == exploded.first_seen, F.col("lines")),
            }
        )
        self.table.upsert(changes, batch_id, deleted=F.col("lines").isNull())
        release(batch_df)

    def _join_pieces(self, partial_sessions: DataFrame) -> DataFrame:
        order_window = Window.partitionBy("order_id").orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("first_seen") - F.unix_micros(previous_end)
        return (
            partial_sessions.withColumn(
                "after_pause", gap_micros > self._gap_seconds * 1_000_000
            )
            .withColumn("burst", F.count_if("after_pause").over(order_window))
            .groupBy("order_id", "burst")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.min("user_id").alias("user_id"),
                F.sum("messages").alias("messages"),
                F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines"),
                F.collect_list("stored_as").alias("stored_as"),
                F.max("arrived_at").alias("arrived_at"),
            )
            # Drop adjacent duplicates from the sorted array. `array_distinct` takes quadratic time on structs.
            .withColumn(
                "lines",
                F.filter(
                    "lines", lambda line, i: ~line.eqNullSafe(F.get("lines", i - 1))
                ),
            )
        )


class InboxJoin:
    """Joins order and order-line files as they land, regardless of arrival order or delay.

    Any row can be matched arbitrarily late. A stream-stream join would keep every row in state and
    process all lines of an order in one task. Instead, both sides are persisted and joined to each
    batch with regular batch joins, which lets Spark broadcast a small batch or split a skewed order.
    Streaming state only tracks when each order was first seen, which limits lookups to previously seen orders.
    """

    _SIDES = {ORDERS_FOLDER: ORDER, ORDER_LINES_FOLDER: ORDER_LINE}

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        landed_schema = (
            StructType(list(EVENT))
            .add("folder", "string")
            .add("arrived_at", "timestamp")
        )
        self._landed = BatchTable(spark, f"{root}/landed_rows", landed_schema)
        self.table = BatchTable(spark, f"{root}/events", EVENT)

    def start(
        self, inbox: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start joining incoming files, resuming from the checkpoint."""
        # The file rows are few but expensive to parse, so repartition them across all cores.
        files = inbox.repartition(
            self.table.spark.sparkContext.defaultParallelism, "file_path"
        )
        parsed_rows = union_by_name(
            parse_csv_files(filter_csv_files(files, folder), schema).withColumn(
                "folder", F.lit(folder)
            )
            for folder, schema in self._SIDES.items()
        )
        rows = with_known_keys(
            parsed_rows.filter(F.col("order_id").isNotNull()), "order_id"
        )
        return stream_batches(
            rows, self._join, self._checkpoint, trigger, large_state=True
        )

    def read(self) -> DataFrame:
        """Return one event per matching pair of order line and order."""
        return self.table.read()

    def _join(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new = batch_df.filter(F.col("known_since").isNull()).select(
            *self._landed.schema.names
        )
        existing = lookup_existing_rows(
            self._landed, batch_df, ["order_id"], batch_id, "arrived_at"
        )
        self._landed.append(new, batch_id)
        self.table.append(
            self._events(new, new.union(existing)).unionByName(
                self._events(existing, new)
            ),
            batch_id,
        )
        release(batch_df)

    def _events(self, line_source: DataFrame, order_source: DataFrame) -> DataFrame:
        def select_side(df: DataFrame, folder: str) -> DataFrame:
            return df.filter(F.col("folder") == folder).select(
                *self._SIDES[folder].names
            )

        return join_order_lines(
            select_side(line_source, ORDER_LINES_FOLDER),
            select_side(order_source, ORDERS_FOLDER),
        )
