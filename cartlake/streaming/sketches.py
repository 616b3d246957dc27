"""Streaming estimates over the topic's valid events, with state size independent of event volume."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import sum_or_zero
from cartlake.functions.rules import is_valid
from cartlake.operators.messages import decode_events
from cartlake.sources.batch_table import BatchTable
from cartlake.streaming.runtime import DEFAULT_TRIGGER, Trigger, stream_batches


class DailyReach:
    """Approximate distinct counts of orders, customers and products per UTC day, using Theta sketches.

    A Theta sketch retains the `2 ** precision` smallest hashes. It is exact up to that cardinality and
    depends only on the set of values, so duplicates and arrival order do not affect it.
    """

    _ESTIMATES = {
        "approx_orders": "order_id",
        "approx_customers": "user_id",
        "approx_products": "product_id",
    }
    _SCHEMA = """
        sales_date date, valid_events bigint, approx_orders bigint, approx_customers bigint,
        approx_products bigint
    """

    def __init__(self, spark: SparkSession, root: str, precision: int = 13):
        self._checkpoint = f"{root}/checkpoint"
        self._precision = precision
        self.table = BatchTable(
            spark, f"{root}/daily_reach", self._SCHEMA, key=["sales_date"]
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the sketch aggregation over the message stream, resuming from the checkpoint."""
        estimates = [
            F.theta_sketch_estimate(
                F.theta_sketch_agg(source_col, self._precision)
            ).alias(output_col)
            for output_col, source_col in self._ESTIMATES.items()
        ]
        daily_df = (
            decode_events(messages, keep=["msg_timestamp"])
            .filter(is_valid())
            .groupBy(utc_date("msg_timestamp").alias("sales_date"))
            .agg(F.count("*").alias("valid_events"), *estimates)
        )
        return stream_batches(daily_df, self.table.upsert, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return one row per day with at least one valid event."""
        return self.table.read()


class HeavyHitters:
    """Track products with at least `share` of all events, using a mergeable Misra-Gries summary.

    Each batch's exact counts are added to the stored counters, which are then decremented until at most
    `1 / error` remain (Agarwal et al., "Mergeable Summaries", 2012). A counter therefore undercounts by
    at most `error` times the number of events, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        share: float = 0.005,
        error: float = 0.0005,
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._share = share
        self._capacity = math.ceil(1 / error)
        # The row with a null product_id holds the total event count, so one commit covers the whole summary.
        self.summary = BatchTable(
            spark, f"{root}/summary", "product_id bigint, events bigint"
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start counting events per product in the message stream, resuming from the checkpoint."""
        products_df = decode_events(messages).filter(is_valid()).select("product_id")
        return stream_batches(products_df, self._merge, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return every product that may reach `share`, with a lower bound on its count and the exact total."""
        summary_df = self.summary.read()
        total = (
            summary_df.filter("product_id IS NULL")
            .agg(sum_or_zero("events"))
            .first()[0]
        )
        threshold = total * (self._share - 1 / self._capacity)
        return summary_df.filter(
            F.col("product_id").isNotNull() & (F.col("events") >= threshold)
        ).select(
            "product_id",
            F.col("events").alias("approx_events"),
            F.lit(total).cast("long").alias("total_events"),
        )

    def _merge(self, products_df: DataFrame, batch_id: int) -> None:
        is_counter = F.col("product_id").isNotNull()
        top_counts_df = (
            products_df.select(F.explode(F.array("product_id", F.lit(None))), F.lit(1))
            .union(self.summary.read(before=batch_id))
            .toDF("product_id", "events")
            .groupBy("product_id")
            .agg(F.sum("events").alias("events"))
            .orderBy(is_counter, F.desc("events"), "product_id")
            .limit(self._capacity + 2)
            .persist()
        )
        try:
            num_counters, min_count = (
                top_counts_df.filter(is_counter)
                .agg(F.count("*"), F.min("events"))
                .first()
            )
            decrement = min_count if num_counters > self._capacity else 0
            updated_df = top_counts_df.withColumn(
                "events", F.col("events") - F.when(is_counter, decrement).otherwise(0)
            )
            self.summary.replace(updated_df.filter("events > 0"), batch_id)
        finally:
            top_counts_df.unpersist()
