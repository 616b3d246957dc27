"""Audits of the raw events."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cartlake.functions.dates import SECONDS_PER_HOUR, period_number
from cartlake.functions.numbers import sum_or_zero
from cartlake.functions.rules import RULES, is_valid, satisfies_rules
from cartlake.operators.skew import with_previous_row
from cartlake.schema import EVENT, EVENT_ATTRIBUTES, EVENT_FIELDS, EVENT_KEY
from cartlake.workspace import materialize

HOURS_PER_WEEK = 168


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each event field: null count, rule violations, distinct count, range and most frequent value.

    A single scan computes value frequencies for all nine fields, and every statistic is derived from them.
    """
    frequencies = (
        bronze.select(F.inline(F.array(*map(_to_profile_value, EVENT))))
        .groupBy("field", "whole", "real")
        .agg(F.count("*").alias("rows"), F.count_if("invalid").alias("invalid"))
    )
    all_fields = bronze.sparkSession.range(len(EVENT), numPartitions=1).select(
        F.col("id").alias("field")
    )
    value = F.coalesce(F.col("whole").cast("double"), "real")
    row_count = F.col("rows")
    return (
        frequencies.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.get(F.lit(list(EVENT_FIELDS)), F.col("field").cast("int")).alias(
                "field_name"
            ),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_count"),
            sum_or_zero("invalid").alias("invalid_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-row_count, value))
            ).alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
        .drop("field")
    )


def _to_profile_value(field: StructField) -> Column:
    """Wrap a field's value in a common struct schema. Integers stay longs, as large ids lose precision as doubles."""
    value, null_lit = F.col(field.name), F.lit(None)
    is_double = isinstance(field.dataType, DoubleType)
    return F.struct(
        F.lit(EVENT_FIELDS.index(field.name)).alias("field"),
        (null_lit if is_double else value).cast("long").alias("whole"),
        (F.nanvl(value, null_lit) if is_double else null_lit)
        .cast("double")
        .alias("real"),
        (~satisfies_rules(field.name) if field.name in RULES else F.lit(False)).alias(
            "invalid"
        ),
    )


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Find event keys with conflicting duplicates, where silver depends on which row deduplication keeps."""
    versions = (
        bronze.dropna(subset=list(EVENT_KEY))
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )

    def get_name_if_conflicting(col_name: str) -> Column:
        is_partially_null = F.count(col_name).between(1, F.count("*") - 1)
        return F.when(
            is_partially_null | (F.min(col_name) != F.max(col_name)), col_name
        )

    return (
        versions.groupBy(*EVENT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            sum_or_zero(F.when(is_valid(), F.col("copies"))).alias("valid_copies"),
            F.concat_ws(",", *map(get_name_if_conflicting, EVENT_ATTRIBUTES)).alias(
                "differing_fields"
            ),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .filter("versions > 1")
    )


def detect_ingest_outages(
    bronze: DataFrame,
    slot_seconds: int = 300,
    batch_seconds: int = 10,
    false_alarms: float = 0.01,
) -> DataFrame:
    """Find ingestion gaps spanning at least one full time slot, and flag likely outages with `is_outage`.

    To distinguish outages from low traffic, orders are modeled as independent arrivals and each gap is scored on
    two signals: `expected_orders` during the gap, at the median week's rate for those hours of the week, and
    `backlog_orders` in the first batch after it. `surprise` is the negative log probability of both occurring by
    chance. The threshold limits a healthy stream to `false_alarms` expected false positives in total, however
    long it runs. A gap without a backlog indicates low demand rather than a stalled stream and is not flagged.
    """
    ingest_ts = F.col("ingestion_timestamp")
    week_seconds = HOURS_PER_WEEK * SECONDS_PER_HOUR
    arrivals = bronze.groupBy("order_id").agg(
        F.min(ingest_ts).alias("ingestion_timestamp")
    )
    tagged_rows = bronze.select(ingest_ts, F.lit(False).alias("is_order")).union(
        arrivals.select(ingest_ts, F.lit(True))
    )
    count_exprs = F.count_if(~F.col("is_order")).alias("rows"), F.count_if(
        "is_order"
    ).alias("orders")
    batches = materialize(tagged_rows.groupBy(ingest_ts).agg(*count_exprs))
    slots = batches.groupBy(period_number(ingest_ts, slot_seconds).alias("slot")).agg(
        F.min(ingest_ts).alias("resumed_at"),
        F.max(ingest_ts).alias("silent_from"),
        F.min_by("rows", ingest_ts).alias("backlog_rows"),
        F.min_by("orders", ingest_ts).alias("backlog_orders"),
    )
    gaps = materialize(
        with_previous_row(slots, [], ["slot"]).filter("slot > previous.slot + 1")
    )

    def hour_of_week(ts: Column) -> Column:
        return F.pmod(period_number(ts, SECONDS_PER_HOUR), F.lit(HOURS_PER_WEEK)).cast(
            "int"
        )

    orders_by_hour = dict(
        batches.groupBy(hour_of_week(ingest_ts)).sum("orders").collect()
    )
    hourly_profile = [orders_by_hour.get(hour, 0) for hour in range(HOURS_PER_WEEK)]
    weekly_orders = batches.groupBy(period_number(ingest_ts, week_seconds)).agg(
        F.sum("orders").alias("orders")
    )
    median_weekly_orders = (
        weekly_orders.filter("orders > 0").agg(F.median("orders")).first()[0]
    )
    scale = (
        median_weekly_orders / sum(hourly_profile) / SECONDS_PER_HOUR
        if median_weekly_orders
        else 0.0
    )

    def get_rate(ts: Column) -> Column:
        return F.lit(hourly_profile).cast("array<long>")[hour_of_week(ts)]

    def integrate_rate(ts: Column) -> Column:
        """Integrate the arrival rate from the epoch to `ts`, so a gap of any length needs only one subtraction."""
        week_to_date = F.lit([0, *accumulate(hourly_profile)]).cast("array<long>")[
            hour_of_week(ts)
        ]
        full_hours_sum = (
            period_number(ts, week_seconds) * sum(hourly_profile) + week_to_date
        )
        return full_hours_sum * SECONDS_PER_HOUR + get_rate(ts) * F.pmod(
            F.unix_seconds(ts), F.lit(SECONDS_PER_HOUR)
        )

    gap_start = F.col("previous.silent_from")
    gap_end = F.col("resumed_at")
    expected = (integrate_rate(gap_end) - integrate_rate(gap_start)) * scale
    # Exclude the one order needed to end any gap, and score the rest with the Chernoff bound on a Poisson count.
    backlog = F.col("backlog_orders") - 1
    mean = (get_rate(gap_end) + 1) * batch_seconds * scale
    score = expected + F.when(
        backlog > mean, backlog * F.log(F.try_divide(backlog, mean)) - backlog + mean
    ).otherwise(0)
    return gaps.select(
        gap_start,
        gap_end,
        "backlog_rows",
        "backlog_orders",
        expected.alias("expected_orders"),
        score.alias("surprise"),
        ((score > math.log(max(gaps.count(), 1) / false_alarms)) & (backlog > 0)).alias(
            "is_outage"
        ),
    )
