"""Audits of the messages in the topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import sum_or_zero
from cartlake.functions.rules import satisfies_rules
from cartlake.operators.messages import (
    OFFSETS_PER_BLOCK,
    decode_events,
    offset_block,
    parse_payload_fields,
)
from cartlake.operators.skew import join_aggregate
from cartlake.operators.totals import sum_column
from cartlake.schema import EVENT_ATTRIBUTES, EVENT_FIELDS, EVENT_KEY, SEND_ORDER
from cartlake.workspace import truncate_lineage, materialize

# Inclusive upper bound, in seconds, of each replay delay bucket. Longer delays fall into `later`.
REPLAY_HORIZONS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86_400,
    "week": 604_800,
}

# Maps Spark type names to JSON types. Any type not listed here is numeric.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def audit_offsets(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report message volume, offset gaps and out-of-order timestamps for each partition.

    Adjacent messages are compared within offset blocks first and then across block boundaries, so that
    no task has to sort a whole partition.
    """
    message = F.struct("msg_offset", "msg_timestamp")
    single_message_ranges = messages.select(
        "msg_partition",
        offset_block(block_size).alias("block"),
        message.alias("first"),
        message.alias("last"),
        F.lit(1).alias("messages"),
        F.length("msg_value").alias("value_bytes"),
        F.lit(0).alias("offset_gaps"),
        F.lit(0).alias("backward_timestamps"),
    )
    partition_stats = truncate_lineage(
        _merge_offset_ranges(
            _merge_offset_ranges(single_message_ranges, "msg_partition", "block"),
            "msg_partition",
        )
    )
    first_offset = F.col("first.msg_offset")
    last_offset = F.col("last.msg_offset")
    return partition_stats.select(
        "msg_partition",
        "messages",
        F.try_divide("messages", F.lit(sum_column(partition_stats, "messages"))).alias(
            "message_share"
        ),
        "value_bytes",
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.col("messages")).alias("missing_offsets"),
        "offset_gaps",
        "backward_timestamps",
    )


def _merge_offset_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's offset ranges, counting offset gaps and out-of-order timestamps at their boundaries."""
    previous = F.lag("last").over(
        Window.partitionBy(*group_cols).orderBy("first.msg_offset")
    )
    has_offset_gap = F.col("first.msg_offset") - 1 > F.col("previous.msg_offset")
    is_out_of_order = F.col("first.msg_timestamp") < F.col("previous.msg_timestamp")
    return (
        ranges.withColumn("previous", previous)
        .groupBy(*group_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("messages").alias("messages"),
            sum_or_zero("value_bytes").alias("value_bytes"),
            (F.sum("offset_gaps") + F.count_if(has_offset_gap)).alias("offset_gaps"),
            (F.sum("backward_timestamps") + F.count_if(is_out_of_order)).alias(
                "backward_timestamps"
            ),
        )
    )


def audit_message_keys(messages: DataFrame) -> DataFrame:
    """Return orders whose messages span multiple partitions or have a missing or incorrect key."""
    has_key = F.coalesce(F.length("msg_key"), F.lit(0)) > 0
    has_wrong_key = has_key & (
        F.col("msg_key") != F.col("order_id").cast("string").cast("binary")
    )
    return (
        decode_events(messages, keep=["msg_key", "msg_partition"])
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("msg_partition").alias("partition_count"),
            F.count_if(~has_key).alias("missing_keys"),
            F.count_if(has_wrong_key).alias("wrong_keys"),
        )
        .filter("partition_count > 1 OR missing_keys > 0 OR wrong_keys > 0")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level payload field and JSON type, when it was seen, and whether the field is declared."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    type_name = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_type = F.coalesce(F.try_element_at(type_map, type_name), F.lit("number"))
    return (
        messages.select(
            "msg_timestamp",
            F.explode(parse_payload_fields()).alias("member_name", "value"),
        )
        .groupBy("member_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("declared", F.col("member_name").isin(*EVENT_FIELDS))
    )


def compute_replay_delays(messages: DataFrame) -> DataFrame:
    """Bucket duplicates by their delay after the event's first message, and count those that differ from it.

    This shows how many duplicates a consumer would miss with a given deduplication window.
    """
    events = materialize(
        decode_events(messages, keep=SEND_ORDER).filter(satisfies_rules(*EVENT_KEY))
    )
    occurrence = F.struct(*SEND_ORDER, F.struct(*EVENT_ATTRIBUTES).alias("values"))
    event_stats = events.groupBy(*EVENT_KEY).agg(
        F.min(occurrence).alias("first"), F.count("*").alias("copies")
    )
    delay = (
        F.unix_micros("msg_timestamp") - F.unix_micros("first.msg_timestamp")
    ) / 1e6
    horizons = [
        F.when(delay <= seconds, name) for name, seconds in REPLAY_HORIZONS.items()
    ]
    return (
        join_aggregate(events, event_stats.filter("copies > 1"), EVENT_KEY)
        .filter(occurrence != F.col("first"))
        .groupBy(F.coalesce(*horizons, F.lit("later")).alias("horizon"))
        .agg(
            F.count("*").alias("repeats"),
            F.count_if(occurrence["values"] != F.col("first.values")).alias(
                "differing_repeats"
            ),
            F.max(delay).alias("longest_delay_seconds"),
        )
    )
