"""Bronze-to-silver cleaning: deduplicate events, then filter out invalid ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.rules import failed_fields, is_valid, satisfies_rules
from cartlake.operators.skew import repeat_rows
from cartlake.schema import BRONZE, EVENT_ATTRIBUTES, EVENT_KEY, ID_FIELDS
from cartlake.sizing import limit_task_size, task_count
from cartlake.workspace import materialize

INGESTION_ORDER = ("ingestion_timestamp",)

# An order with more bronze rows than this is treated as skewed and spread across all tasks.
CROWDED_ORDER = 200_000


def stamp(rows: DataFrame, column: str, at: datetime | None = None) -> DataFrame:
    """Add a timestamp column with the same value for every row of the run or micro-batch."""
    return rows.withColumn(column, F.current_timestamp() if at is None else F.lit(at))


def dedup_events(
    events: DataFrame, arrival: Sequence[str] = INGESTION_ORDER
) -> DataFrame:
    """Keep the earliest row per event key by the `arrival` columns, breaking ties by lowest attribute values.

    Spark drops duplicates within each task before the shuffle, so heavily duplicated keys do not cause skew.
    """
    order_by = ", ".join(f"{name} NULLS LAST" for name in (*arrival, *EVENT_ATTRIBUTES))
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(EVENT_KEY)} ORDER BY {order_by})"
    )
    return events.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def filter_required_ids(events: DataFrame) -> DataFrame:
    """Keep events that have order, customer and product IDs."""
    return events.filter(satisfies_rules(*ID_FIELDS))


def filter_positive(events: DataFrame) -> DataFrame:
    """Keep events with a positive order number and cart position."""
    return events.filter(satisfies_rules("order_number", "add_to_cart_order"))


def filter_calendar_range(events: DataFrame) -> DataFrame:
    """Keep events with a valid day of week and hour of day."""
    return events.filter(satisfies_rules("order_dow", "order_hour_of_day"))


def filter_reorder_flag(events: DataFrame) -> DataFrame:
    """Keep events whose reorder flag is 0 or 1."""
    return events.filter(satisfies_rules("reordered"))


def clean_silver(
    bronze: DataFrame,
    arrival: Sequence[str] = INGESTION_ORDER,
    at: datetime | None = None,
) -> DataFrame:
    """Build the silver table. Deduplication runs first, so a key is dropped if its earliest row is invalid."""
    return (
        dedup_events(bronze, arrival)
        .transform(filter_required_ids)
        .transform(filter_positive)
        .transform(filter_calendar_range)
        .transform(filter_reorder_flag)
        .transform(stamp, "silver_processed_timestamp", at)
    )


def clean_silver_clustered_by_order(
    bronze: DataFrame, arrival: Sequence[str] = INGESTION_ORDER
) -> DataFrame:
    """Return the rows of `clean_silver` clustered by order, at the cost of counting them first.

    An order's lines repeat its attributes, so clustering makes files and later shuffles much smaller.
    It also avoids a shuffle when grouping by order.
    """
    with_order_id = bronze.filter(satisfies_rules("order_id"))
    spark = bronze.sparkSession
    row_count = with_order_id.count()
    skewed_ids_expr = F.collect_list(
        F.when(F.col("count") > CROWDED_ORDER, F.col("order_id"))
    )
    with limit_task_size(spark, row_count):
        skewed_ids = (
            with_order_id.groupBy("order_id").count().agg(skewed_ids_expr).first()[0]
        )
    is_skewed = F.col("order_id").isin(skewed_ids)
    clustered = with_order_id.filter(~is_skewed).repartition(
        task_count(spark, row_count), "order_id"
    )
    silver = clean_silver(clustered, arrival)
    return (
        silver.union(clean_silver(with_order_id.filter(is_skewed), arrival))
        if skewed_ids
        else silver
    )


def get_quarantined_events(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return every bronze row that is not in `silver`, with a `reason` and its `failed_fields`.

    A row is `invalid` if it fails validation, a `duplicate` if silver has another row with its key, and
    `displaced` if an invalid row with its key came first. These rows plus silver add up to exactly bronze.
    `silver` must be derived from `bronze`. Full rows are compared only for orders where silver is missing a valid row.
    """
    invalid = bronze.filter(~is_valid()).select(
        *BRONZE.names, F.lit("invalid").alias("reason")
    )
    valid = bronze.filter(is_valid())
    count_deltas = valid.select("order_id", F.lit(1).alias("sign")).union(
        silver.select("order_id", F.lit(-1))
    )
    mismatched_orders = materialize(
        count_deltas.groupBy("order_id")
        .agg(F.sum("sign").alias("lost"))
        .filter("lost != 0")
        .drop("lost")
    )
    valid, silver = (
        df.join(mismatched_orders, "order_id", "left_semi") for df in (valid, silver)
    )
    dropped_rows = (
        valid.select(*BRONZE.names, F.lit(1).alias("copies"))
        .unionByName(silver.select(*BRONZE.names, F.lit(-1).alias("copies")))
        .groupBy(*BRONZE.names)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    silver_keys = silver.select(*EVENT_KEY, F.lit("duplicate").alias("reason"))
    with_reason = dropped_rows.join(silver_keys, list(EVENT_KEY), "left").fillna(
        {"reason": "displaced"}
    )
    return invalid.unionByName(repeat_rows(with_reason, "copies")).withColumn(
        "failed_fields", failed_fields()
    )
