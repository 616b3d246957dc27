"""Streaming monitors for the topic's data quality, message volume and late messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.functions.dates import SECONDS_PER_HOUR, period_number, utc_hour
from cartlake.functions.numbers import ratio_or_zero, sum_or_zero
from cartlake.functions.rules import is_valid, quality_status
from cartlake.operators.messages import OFFSETS_PER_BLOCK, decode_events, offset_block
from cartlake.operators.quality import null_id_counts
from cartlake.schema import MESSAGE, MESSAGE_POSITION, SEND_ORDER
from cartlake.sources.batch_table import BatchTable
from cartlake.streaming.runtime import DEFAULT_TRIGGER, Trigger, stream_batches

MICROS_PER_SECOND = 1_000_000


class QualityMonitor:
    """Tracks data quality per UTC hour of send time. State is one row per hour, so no watermark is needed."""

    _SCHEMA = """
        window_start timestamp, messages bigint, valid_events bigint, null_order_id_count bigint,
        null_user_id_count bigint, null_product_id_count bigint, valid_rate double, quality_status string
    """

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        self.table = BatchTable(
            spark, f"{root}/hourly_quality", self._SCHEMA, key=["window_start"]
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start aggregating hourly quality metrics, resuming from the checkpoint."""
        hourly_quality = (
            decode_events(messages, keep=["msg_timestamp"])
            .groupBy(utc_hour("msg_timestamp").alias("window_start"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_valid()).alias("valid_events"),
                *null_id_counts(),
            )
            .withColumn("valid_rate", ratio_or_zero("valid_events", "messages"))
            .withColumn("quality_status", quality_status("valid_events"))
        )
        return stream_batches(
            hourly_quality, self.table.upsert, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return one row per hour with at least one message."""
        return self.table.read()


class VolumeAlerts:
    """Flags hours whose message count deviates from the mean for the same hour over the previous `days`.

    A spike is above baseline * `factor` and a drop is below baseline / `factor`. The larger of the count
    and the baseline must be at least `min_messages`. Late messages can invalidate an alert, so alerts are
    recomputed from the hourly counts after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days: int = 7,
        factor: int = 3,
        min_messages: int = 20,
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._days = days
        self._factor = factor
        self._min_messages = min_messages
        self._volume = BatchTable(
            spark, f"{root}/hourly_volume", "hour bigint, messages bigint", key=["hour"]
        )
        self.table = BatchTable(
            spark,
            f"{root}/alerts",
            "window_start timestamp, messages bigint, baseline double, alert string",
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start counting messages per hour, resuming from the checkpoint."""
        hour = period_number("msg_timestamp", SECONDS_PER_HOUR).alias("hour")
        volume = messages.groupBy(hour).agg(F.count("*").alias("messages"))
        return stream_batches(volume, self._refresh, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return one row per hour with a spike or a drop."""
        return self.table.read()

    def _refresh(self, updated_counts: DataFrame, batch_id: int) -> None:
        self._volume.upsert(updated_counts, batch_id)
        self.table.replace(self._alerts(self._volume.read()), batch_id)

    def _alerts(self, volume: DataFrame) -> DataFrame:
        first_hour, last_hour = volume.agg(
            F.min("hour") + 24 * self._days, F.max("hour")
        ).first()
        # Project each count onto the same hour of the following days. This also fills in hours with no messages.
        lag = F.col("days_later")
        message_count = F.col("messages")
        hourly_counts = (
            volume.withColumn(
                "days_later", F.explode(F.sequence(F.lit(0), F.lit(self._days)))
            )
            .groupBy((F.col("hour") + 24 * lag).alias("hour"))
            .agg(
                sum_or_zero(F.when(lag == 0, message_count)).alias("messages"),
                sum_or_zero(F.when(lag > 0, message_count)).alias("earlier"),
            )
            .filter(F.col("hour").between(first_hour, last_hour))
        )
        # Scale both sides by the number of days so that the comparisons use integer arithmetic.
        scaled_count = message_count * self._days
        baseline_sum = F.col("earlier")
        scaled_min = self._min_messages * self._days
        alert = F.when(
            (scaled_count >= scaled_min) & (scaled_count > self._factor * baseline_sum),
            "spike",
        ).when(
            (baseline_sum >= scaled_min) & (scaled_count * self._factor < baseline_sum),
            "drop",
        )
        return hourly_counts.filter(alert.isNotNull()).select(
            F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("window_start"),
            message_count,
            (baseline_sum / self._days).alias("baseline"),
            alert.alias("alert"),
        )


class LateMessageLog:
    """Logs messages that lag far behind their partition clock, the maximum send time at lower offsets.

    A topic has few partitions, so one task per partition would limit parallelism. Each batch is split into
    offset blocks, and each block computes a running maximum seeded from the maxima of the preceding blocks.

    A broker delivers each partition in offset order, but files can arrive out of order. All positions are
    therefore stored, and a partition is fully reprocessed when an offset below its last offset arrives.
    """

    _SCHEMA = """
        msg_partition int, msg_offset bigint, msg_timestamp timestamp, partition_clock timestamp,
        late_seconds bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tolerance_seconds: int = 600,
        block_size: int = OFFSETS_PER_BLOCK,
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._tolerance_seconds = tolerance_seconds
        self._block_size = block_size
        self._clocks = BatchTable(
            spark,
            f"{root}/clocks",
            "msg_partition int, clock timestamp, last_offset bigint",
        )
        self._positions = BatchTable(
            spark,
            f"{root}/positions",
            StructType([MESSAGE[name] for name in SEND_ORDER]),
        )
        self.table = BatchTable(
            spark, f"{root}/late_messages", self._SCHEMA, key=MESSAGE_POSITION
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start detecting late messages, resuming from the checkpoint."""
        return stream_batches(
            messages.select(*SEND_ORDER), self._log, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return one row per late message, with the partition clock at its offset and its delay in whole seconds."""
        return self.table.read()

    def _log(self, batch_df: DataFrame, batch_id: int) -> None:
        self._positions.append(batch_df, batch_id)
        messages = self._positions.read_batch(batch_id)
        stored_clocks = self._clocks.read(before=batch_id)
        min_offsets = messages.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first_offset")
        )
        out_of_order = (
            min_offsets.join(stored_clocks, "msg_partition")
            .filter("first_offset < last_offset")
            .collect()
        )
        if out_of_order:
            needs_reprocessing = F.col("msg_partition").isin(
                [row.msg_partition for row in out_of_order]
            )
            messages = messages.union(
                self._positions.read(before=batch_id).filter(needs_reprocessing)
            )
            stored_clocks = stored_clocks.filter(~needs_reprocessing)
        self._judge(
            messages.withColumn("block", offset_block(self._block_size)),
            stored_clocks,
            batch_id,
        )

    def _judge(
        self, messages: DataFrame, stored_clocks: DataFrame, batch_id: int
    ) -> None:
        # A stored clock has a null block, so it sorts first within its partition.
        clocks = (
            messages.groupBy("msg_partition", "block")
            .agg(
                F.max("msg_timestamp").alias("clock"),
                F.max("msg_offset").alias("last_offset"),
            )
            .unionByName(stored_clocks, allowMissingColumns=True)
        )
        preceding = (Window.unboundedPreceding, -1)
        earlier_blocks = (
            Window.partitionBy("msg_partition").orderBy("block").rowsBetween(*preceding)
        )
        earlier_offsets = (
            Window.partitionBy("msg_partition", "block")
            .orderBy("msg_offset")
            .rowsBetween(*preceding)
        )
        initial_clocks = clocks.select(
            "msg_partition",
            "block",
            F.max("clock").over(earlier_blocks).alias("at_start"),
        )
        late_messages = (
            messages.join(initial_clocks, ["msg_partition", "block"], "left")
            .withColumn(
                "partition_clock",
                F.greatest("at_start", F.max("msg_timestamp").over(earlier_offsets)),
            )
            .withColumn(
                "delay",
                F.unix_micros("partition_clock") - F.unix_micros("msg_timestamp"),
            )
            .filter(F.col("delay") > self._tolerance_seconds * MICROS_PER_SECOND)
            .withColumn("late_seconds", F.expr(f"delay DIV {MICROS_PER_SECOND}"))
        )
        self.table.upsert(late_messages, batch_id)
        new_clocks = clocks.groupBy("msg_partition").agg(
            *(F.max(name).alias(name) for name in ("clock", "last_offset"))
        )
        self._clocks.replace(new_clocks, batch_id)
