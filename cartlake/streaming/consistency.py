"""Reconcile the live gold tables against live silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.metrics import (
    GOLD_METRIC_COLUMNS,
    customer_metrics,
    hourly_metrics,
    product_metrics,
    union_gold_tables,
)
from cartlake.streaming.gold import (
    LiveCustomerMetrics,
    LiveHourlyMetrics,
    LiveProductMetrics,
)
from cartlake.streaming.silver import LiveSilver

LIVE_GOLD = {
    "product_metrics": (LiveProductMetrics, product_metrics),
    "customer_metrics": (LiveCustomerMetrics, customer_metrics),
    "hourly_metrics": (LiveHourlyMetrics, hourly_metrics),
}


def check_live_gold(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Return the groups where current gold differs from a rebuild from current silver. This check is read-only.

    A group's status is `missing` (not in gold), `unexpected` (only in gold) or `changed` (see `differing_fields`).
    Processing lag also causes differences, so a mismatch indicates an error only if it persists after gold catches up.
    """
    silver_df = LiveSilver(spark, silver_root).read()
    live_df = union_gold_tables(
        {
            name: live_cls(spark, gold_root).read()
            for name, (live_cls, _) in LIVE_GOLD.items()
        }
    )
    rebuilt_df = union_gold_tables(
        {name: rebuild(silver_df) for name, (_, rebuild) in LIVE_GOLD.items()}
    )

    join_keys = ["table_name", "group_id"]
    joined_df = live_df.select(
        *join_keys, F.struct(*GOLD_METRIC_COLUMNS).alias("live")
    ).join(
        rebuilt_df.select(*join_keys, F.struct(*GOLD_METRIC_COLUMNS).alias("rebuilt")),
        join_keys,
        "full",
    )
    status = (
        F.when(F.isnull("live"), "missing")
        .when(F.isnull("rebuilt"), "unexpected")
        .otherwise("changed")
    )
    diff_cols = (
        F.when(F.expr(f"live.{name} IS DISTINCT FROM rebuilt.{name}"), name)
        for name in GOLD_METRIC_COLUMNS
    )
    return joined_df.filter("live IS DISTINCT FROM rebuilt").select(
        *join_keys,
        status.alias("status"),
        F.when(status == "changed", F.concat_ws(",", *diff_cols))
        .otherwise("")
        .alias("differing_fields"),
        F.col("live.total_products").alias("live_products"),
        F.col("rebuilt.total_products").alias("rebuilt_products"),
    )
