"""Transformations that build events from the order and order-line exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import finite_or_null, sum_or_zero
from cartlake.operators.skew import running_totals
from cartlake.operators.totals import row_counts
from cartlake.schema import EVENT, EVENT_ATTRIBUTES, EVENT_KEY

# Default number of events sent by a bounded publishing run.
DEFAULT_EVENT_LIMIT = 100_000


def join_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to orders on `order_id`. Unmatched rows are dropped, and duplicate keys fan out."""
    return lines.join(orders, "order_id")


def project_events(joined: DataFrame) -> DataFrame:
    """Select the nine event fields and cast them to the schema's types. Non-finite day gaps become null."""
    events = joined.select(
        *(F.col(field.name).try_cast(field.dataType) for field in EVENT)
    )
    return events.withColumn(
        "days_since_prior_order", finite_or_null(F.col("days_since_prior_order"))
    )


def limit_events(
    events: DataFrame, limit: int | None = DEFAULT_EVENT_LIMIT
) -> DataFrame:
    """Return the first `limit` events, sorted by key and then attributes for determinism. None or 0 keeps all."""
    if not limit:
        return events
    return events.orderBy(
        *map(F.asc_nulls_last, (*EVENT_KEY, *EVENT_ATTRIBUTES))
    ).limit(limit)


def build_events_from_exports(
    lines: DataFrame, orders: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build events from the two exports, optionally keeping only the first `limit`.

    Cumulative counts identify the boundary order that reaches the limit. The scans skip later orders and
    read earlier ones in parallel. Only the boundary order is sorted and truncated, however large the limit.
    """
    events = project_events(join_order_lines(lines, orders))
    if not limit:
        return events
    event_counts = (
        compute_join_cardinality(lines, orders)
        .filter("joined_events > 0")
        .select("order_id", "joined_events")
    )
    cumulative_counts = running_totals(
        event_counts, [], ["order_id"], events_so_far=F.col("joined_events")
    )
    boundary_order = (
        cumulative_counts.filter(F.col("events_so_far") >= limit)
        .orderBy("order_id")
        .first()
    )
    if boundary_order is None:
        return events
    remaining_limit = limit - (
        boundary_order.events_so_far - boundary_order.joined_events
    )
    boundary_events = limit_events(
        events.filter(F.col("order_id") == boundary_order.order_id), remaining_limit
    )
    return events.filter(F.col("order_id") < boundary_order.order_id).union(
        boundary_events
    )


def compute_join_cardinality(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each export's rows and the resulting join rows per order ID, without running the join."""
    tagged_keys = orders.select("order_id", F.lit(True).alias("is_order")).union(
        lines.select("order_id", F.lit(False))
    )
    joined_count = F.when(
        F.col("order_id").isNotNull(), F.col("order_rows") * F.col("line_rows")
    ).otherwise(0)
    return (
        tagged_keys.groupBy("order_id")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("line_rows"),
        )
        .withColumn("joined_events", joined_count)
    )


def count_rows_by_stage(
    lines: DataFrame, orders: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return the row count at each stage from the exports to silver."""
    export_counts = compute_join_cardinality(lines, orders).agg(
        sum_or_zero("order_rows").alias("orders"),
        sum_or_zero("line_rows").alias("order_lines"),
        sum_or_zero("joined_events").alias("joined_events"),
    )
    layer_counts = row_counts({"bronze": bronze, "silver": silver})
    return export_counts.unpivot(
        [], export_counts.columns, "stage", "row_count"
    ).unionByName(layer_counts)
