"""Skew-resistant windows, joins and row replication that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.workspace import materialize

COPIES_PER_TASK = 1_000_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add a cumulative sum per group for each named measure, including the current row.

    Equivalent to `sum(measure) over (partition by group_cols order by order_cols)`, without requiring
    one task to process an entire group. Empty `group_cols` gives a global sum, and a constant measure
    of 1 gives row numbers. `order_cols` must have no ties, and measures must not be null.

    Rows are range-partitioned evenly and summed within each partition. Only a partition's first and
    last groups can span a boundary, so computing offsets takes at most two subtotal rows per
    partition. The partitions are materialized because their boundaries are sampled and would change
    if recomputed.
    """
    ranged = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = materialize(ranged).withColumn(
        "_group", F.struct(F.lit(0).alias("_all"), *group_cols)
    )

    subtotal = F.struct("_group", *measures)
    boundary_totals = (
        partitioned.groupBy("_slice", "_group")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("_edges")
        )
        .select("_slice", F.inline("_edges"))
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = boundary_totals.select(
        "_slice",
        "_group",
        *(
            F.sum(name).over(offset_window).alias(f"_carried_{name}")
            for name in measures
        ),
    )

    local_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (
            F.sum(measure).over(local_window) + F.coalesce(f"_carried_{name}", F.lit(0))
        ).alias(name)
        for name, measure in measures.items()
    ]
    return partitioned.join(F.broadcast(offsets), ["_slice", "_group"], "left").select(
        *df.columns, *totals
    )


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add the preceding row in each group as the struct `previous`. A skew-resistant equivalent of `lag`."""
    numbered = running_totals(df, group_cols, order_cols, _place=F.lit(1))
    row_key, next_row_key = (
        F.struct(*group_cols, (F.col("_place") + offset).alias("_place"))
        for offset in (0, 1)
    )
    shifted = numbered.select(
        next_row_key.alias("_row"), F.struct(*df.columns).alias("previous")
    )
    return (
        numbered.withColumn("_row", row_key)
        .join(shifted, "_row", "left")
        .select(*df.columns, "previous")
    )


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, allowing hot keys to be split across tasks.

    AQE skew join optimization applies only when both sides come directly from a shuffle. The aggregate
    is already partitioned by the join keys and would not be reshuffled, so a rebalance hint forces it.
    """
    return df.join(aggregate.hint("rebalance"), list(join_keys), how)


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Emit each row `count_col` times, splitting large counts across tasks. Counts must be positive."""
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(per_task)
    )
    chunks = df.withColumn("_start", F.explode(chunk_starts))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(per_task)).cast(
        "int"
    )
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )
