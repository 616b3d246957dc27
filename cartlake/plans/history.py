"""Daily SCD Type 2 history of the gold customer metrics, for reproducing reports as of any date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import avg_cart_size, reorder_rate
from cartlake.plans.incremental import (
    ProcessedMonthLog,
    DeduplicatedEvents,
    get_new_keys_since,
    ingested_since,
)
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.folders import union_by_name
from cartlake.workspace import materialize, release

_COUNT_COLUMNS = ("total_orders", "total_products", "total_reorders")
_HISTORY_SCHEMA = """
    user_id bigint, valid_from date, valid_to date, is_current boolean, total_orders bigint,
    total_products bigint, total_reorders bigint, avg_cart_size double, reorder_rate double
"""


class CustomerHistory:
    """Cumulative end-of-day metrics, with one version per customer and UTC day that has new silver rows.

    Bronze is loaded month by month. Each load closes the superseded versions and inserts new ones. If a
    month changes later, it is reprocessed along with all subsequent months.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._first_copies = DeduplicatedEvents(spark, f"{root}/first_copies")
        self._months = ProcessedMonthLog(spark, f"{root}/applied_months")
        self.versions = BatchTable(
            spark,
            f"{root}/customer_history",
            _HISTORY_SCHEMA,
            key=["user_id", "valid_from"],
        )

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is exclusive."""
        return self.versions.read()

    def as_of(self, day: date) -> DataFrame:
        """Return the customer metrics that a full rebuild at the end of `day` would have produced."""
        snapshot = self.read().filter(
            (F.col("valid_from") <= day)
            & (F.col("is_current") | (F.col("valid_to") > day))
        )
        return snapshot.drop("valid_from", "valid_to", "is_current")

    def load(self, bronze: DataFrame) -> int:
        """Load new or changed bronze months, oldest first, and return the number of months processed."""
        pending = self._months.pending(bronze)
        if pending:
            self._first_copies.offer(bronze.filter(ingested_since(min(pending))))
            increments = materialize(self._daily_additions(min(pending)))
            for month, digest in pending.items():
                self._apply(
                    increments.filter(F.trunc("valid_from", "month") == month), month
                )
                self._months.record(month, digest)
            release(increments)
        return len(pending)

    def _daily_additions(self, since: date) -> DataFrame:
        silver = self._first_copies.silver()
        lines = silver.filter(ingested_since(since)).selectExpr(
            "user_id",
            "ingestion_timestamp",
            "1 AS total_products",
            "reordered AS total_reorders",
        )
        orders = get_new_keys_since(silver, since, ["user_id", "order_id"]).withColumn(
            "total_orders", F.lit(1)
        )
        by_day = union_by_name([lines, orders]).groupBy(
            "user_id", utc_date("ingestion_timestamp").alias("valid_from")
        )
        return by_day.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

    def _apply(self, increments: DataFrame, month: date) -> None:
        """Apply daily increments to the version valid at month start. Each customer has at most one row per day."""
        existing = self.versions.read().filter(
            F.col("is_current") | (F.col("valid_to") >= month)
        )
        is_baseline = F.col("valid_from") < month
        baseline = existing.filter(is_baseline).select(
            *self.versions.key, *_COUNT_COLUMNS, F.col("valid_to").alias("stored_end")
        )
        # Existing versions from this month onward get null counts, so they are deleted unless an increment matches.
        combined = union_by_name(
            [
                baseline,
                increments,
                existing.filter(~is_baseline).select(self.versions.key),
            ]
        )
        daily = combined.groupBy(self.versions.key).agg(
            *(F.max(name).alias(name) for name in (*_COUNT_COLUMNS, "stored_end"))
        )

        window = Window.partitionBy("user_id").orderBy("valid_from")
        is_deleted = F.col("total_products").isNull()
        valid_to = F.min(F.when(~is_deleted, F.col("valid_from"))).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        )
        totals = {name: F.sum(name).over(window) for name in _COUNT_COLUMNS}
        versions = daily.withColumns(
            dict(
                totals,
                is_gone=is_deleted,
                valid_to=valid_to,
                is_current=valid_to.isNull(),
            )
        )
        changed = versions.filter(
            ~is_baseline | ~F.col("valid_to").eqNullSafe(F.col("stored_end"))
        )
        self.versions.upsert(
            changed.select("*", avg_cart_size(), reorder_rate()),
            self.versions.next_batch(),
            deleted=F.col("is_gone"),
        )
