"""Gold tables maintained incrementally from `LiveSilver`.

Each table applies a batch's signed deltas and writes only the affected rows. State that grows with the number
of orders or customers is kept in Spark's state store, so lookups are limited to small tables.
Totals are read from the pre-batch snapshot, which makes batch retries idempotent.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from cartlake.functions.numbers import avg_cart_size, estimated_revenue, reorder_rate
from cartlake.operators.catalog import with_catalog
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.folders import union_by_name
from cartlake.streaming.runtime import Trigger, stream_batches
from cartlake.streaming.silver import LiveSilver, SilverBatch, SilverChangeFeed
from cartlake.streaming.state import BatchFeed
from cartlake.workspace import materialize, release

LOOKBACK_DAYS = (1, 32)
_SALES_COLUMNS = ("total_products", "total_reorders")


def _sales_deltas() -> list[Column]:
    change = F.col("change")
    return [
        change.alias("total_products"),
        (change * F.col("reordered")).alias("total_reorders"),
    ]


def _accumulate_totals(
    table: BatchTable, deltas: DataFrame, batch_id: int, predicate: Column | None = None
) -> DataFrame:
    """Add `deltas` to a small table's totals and return the affected rows. `predicate` filters the stored rows."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in table.key]
    stored = (
        table.read(before=batch_id)
        .filter(F.lit(True) if predicate is None else predicate)
        .select(*deltas.columns)
    )
    combined = union_by_name([deltas.withColumn("touched", F.lit(True)), stored])
    return (
        combined.groupBy(*table.key)
        .agg(*sums, F.bool_or("touched").alias("touched"))
        .filter("touched")
        .drop("touched")
    )


class _DeltaAggregator:
    """Aggregates the silver change feed into per-group deltas of sums and distinct counts.

    The state holds a reference count of events per group and distinct value. This keeps distinct counts exact
    under retractions: a value stops being counted only when its last event is retracted.
    """

    def __init__(
        self, spark: SparkSession, root: str, group_key: str, **distinct_columns: str
    ):
        self._changes = SilverChangeFeed(spark, root).table
        self._group = group_key
        self._counted = distinct_columns

    def start(
        self,
        handle: Callable[[DataFrame, int], None],
        checkpoint: str,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Call `handle` with a row per affected group, including `latest_added` and `latest_withdrawn` send times."""
        measures = F.create_map(
            *(
                expr
                for name, column in self._counted.items()
                for expr in (F.lit(name), column)
            )
        )
        sent_at = F.col("msg_timestamp")
        is_insert = F.col("change") > 0
        deltas = self._changes.stream().select(
            self._group,
            F.explode(measures).alias("measure", "value"),
            *_sales_deltas(),
            F.when(is_insert, sent_at).alias("latest_added"),
            F.when(~is_insert, sent_at).alias("latest_withdrawn"),
        )
        event_counts = deltas.groupBy(self._group, "measure", "value").agg(
            F.sum("total_products").alias("events")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handle(self._by_group(batch_df), batch_id)

        combined = deltas.unionByName(event_counts, allowMissingColumns=True)
        return stream_batches(
            combined, process_batch, checkpoint, trigger, large_state=True
        )

    def _by_group(self, batch_df: DataFrame) -> DataFrame:
        per_value = batch_df.groupBy(self._group, "measure", "value").agg(
            *_total_aggregates("events", *_SALES_COLUMNS)
        )
        distinct_delta = (
            F.sign("events") - F.sign(F.col("events") - F.col("total_products"))
        ).cast("long")
        # Each event appears once per measure, so additive totals use only the first to avoid double counting.
        metrics = {name: (name, distinct_delta) for name in self._counted}
        metrics |= {
            name: (next(iter(self._counted)), F.col(name)) for name in _SALES_COLUMNS
        }
        deltas = {
            name: F.when(F.col("measure") == measure, delta).otherwise(0)
            for name, (measure, delta) in metrics.items()
        }
        return (
            per_value.withColumns(deltas)
            .groupBy(self._group)
            .agg(*_total_aggregates(*metrics))
        )


def _total_aggregates(*sum_columns: str) -> list[Column]:
    max_timestamps = [
        F.max(name).alias(name) for name in ("latest_added", "latest_withdrawn")
    ]
    return [*(F.sum(name).alias(name) for name in sum_columns), *max_timestamps]


class _LiveGroupMetrics:
    """A gold table with exact distinct order and customer counts, for a grouping key of bounded cardinality."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        group_key = schema.split()[0]
        self.table = BatchTable(spark, f"{root}/{name}", schema, key=[group_key])
        self._counting = _DeltaAggregator(
            spark, root, group_key, total_orders="order_id", unique_users="user_id"
        )
        self._checkpoint = f"{root}/checkpoints/{name}"

    def streams(self) -> list[Callable[[Trigger], StreamingQuery]]:
        """Return the function that starts the table's streaming query."""
        return [partial(self._counting.start, self._add, self._checkpoint)]

    def read(self) -> DataFrame:
        """Return one row per group with at least one silver event."""
        return self.table.read()

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        totals = _accumulate_totals(
            self.table, deltas.drop("latest_added", "latest_withdrawn"), batch_id
        )
        self.table.upsert(
            totals.select("*", reorder_rate()),
            batch_id,
            deleted=F.col("total_products") == 0,
        )


class LiveHourlyMetrics(_LiveGroupMetrics):
    """Gold metrics by hour of day."""

    _SCHEMA = """
        order_hour_of_day int, total_orders bigint, total_products bigint, total_reorders bigint,
        unique_users bigint, reorder_rate double
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "hourly_metrics", self._SCHEMA)


class LiveProductMetrics(_LiveGroupMetrics):
    """Gold metrics by product."""

    _SCHEMA = """
        product_id bigint, total_orders bigint, unique_users bigint, total_reorders bigint,
        total_products bigint, reorder_rate double
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "product_metrics", self._SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per product with at least one silver event."""
        return (
            super().read().withColumnRenamed("total_products", "total_product_events")
        )


class LiveCustomerMetrics:
    """Gold metrics by customer, including the send time of each customer's latest silver event.

    Customer cardinality is high, so totals are kept in a second query's state rather than looked up in the table.
    """

    _SCHEMA = """
        user_id bigint, total_orders bigint, total_products bigint, total_reorders bigint,
        avg_cart_size double, reorder_rate double, last_seen timestamp
    """
    _CHANGES = """
        user_id bigint, total_orders bigint, total_products bigint, total_reorders bigint,
        latest_added timestamp, latest_withdrawn timestamp
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(
            spark, f"{root}/customer_metrics", self._SCHEMA, key=["user_id"]
        )
        self._counting = _DeltaAggregator(
            spark, root, "user_id", total_orders="order_id"
        )
        self._changes = BatchFeed(
            spark, f"{root}/customer_changes", StructType.fromDDL(self._CHANGES)
        )
        self._silver = LiveSilver(spark, root)
        self._checkpoints = f"{root}/checkpoints"

    def streams(self) -> list[Callable[[Trigger], StreamingQuery]]:
        """Return the functions that start the table's two streaming queries."""
        start_deltas = partial(
            self._counting.start,
            self._changes.append,
            f"{self._checkpoints}/customer_changes",
        )
        return [start_deltas, self._start_totals]

    def read(self) -> DataFrame:
        """Return one row per customer with at least one silver event."""
        return self.table.read()

    def _start_totals(self, trigger: Trigger) -> StreamingQuery:
        totals = (
            self._changes.stream()
            .groupBy("user_id")
            .agg(*_total_aggregates("total_orders", *_SALES_COLUMNS))
        )
        return stream_batches(
            totals,
            self._store,
            f"{self._checkpoints}/customer_metrics",
            trigger,
            large_state=True,
        )

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        totals = materialize(totals)
        to_recompute = totals.filter(
            "total_products > 0 AND latest_withdrawn >= latest_added"
        )
        customers = totals.join(
            self._latest_events(to_recompute), "user_id", "left"
        ).select(
            "*",
            avg_cart_size(),
            reorder_rate(),
            F.coalesce("latest_kept", "latest_added").alias("last_seen"),
        )
        self.table.upsert(customers, batch_id, deleted=F.col("total_products") == 0)
        release(totals)

    def _latest_events(self, customers: DataFrame) -> DataFrame:
        """Recompute the latest send time for customers whose latest event was retracted, as max is not invertible.

        Silver is scanned with widening lookback windows from that event. The first usually covers all customers.
        """
        customer_count, min_retracted_ts = customers.agg(
            F.count("*"), F.unix_seconds(F.min("latest_added"))
        ).first()
        if not customer_count:
            return customers.selectExpr("user_id", "latest_added AS latest_kept").limit(
                0
            )
        events = self._silver.read().join(customers, "user_id", "left_semi")
        for days in LOOKBACK_DAYS:
            cutoff = F.timestamp_seconds(
                F.lit(min_retracted_ts - days * SECONDS_PER_DAY)
            )
            recent_events = events.filter(F.col("msg_timestamp") >= cutoff)
            if recent_events.select("user_id").distinct().count() == customer_count:
                events = recent_events
                break
        return events.groupBy("user_id").agg(
            F.max("msg_timestamp").alias("latest_kept")
        )


class LiveDepartmentSales:
    """Sales per UTC day and catalog department."""

    _SCHEMA = """
        sales_date date, department_id bigint, department string, total_products bigint,
        total_reorders bigint, estimated_revenue double
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame,
        departments: DataFrame,
    ):
        self._products = products
        self._departments = departments
        self.table = BatchTable(
            spark,
            f"{root}/department_sales",
            self._SCHEMA,
            ["sales_date", "department_id"],
        )

    def apply(self, batch: SilverBatch) -> None:
        """Upsert totals for the days and departments affected by the batch."""
        deltas = with_catalog(batch.changes, self._products, "department_id").select(
            utc_date("msg_timestamp").alias("sales_date"),
            "department_id",
            *_sales_deltas(),
        )
        sales = _accumulate_totals(self.table, deltas, batch.id).join(
            self._departments, "department_id", "left"
        )
        self.table.upsert(
            sales.select("*", estimated_revenue()),
            batch.id,
            F.col("total_products") == 0,
        )

    def read(self) -> DataFrame:
        """Return one row per day and department with at least one silver event."""
        return self.table.read()


class LiveProductVelocity:
    """Product throughput and revenue over a one-hour window that slides every 15 minutes."""

    _SCHEMA = """
        window_start timestamp, total_products bigint, total_reorders bigint, products_per_second double,
        estimated_revenue double
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(
            spark, f"{root}/product_velocity", self._SCHEMA, key=["window_start"]
        )

    def apply(self, batch: SilverBatch) -> None:
        """Upsert totals for the windows affected by the batch."""
        windowed = batch.changes.select(
            F.window("msg_timestamp", "1 hour", "15 minutes"), *_sales_deltas()
        )
        deltas = windowed.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        rate = (F.col("total_products") / SECONDS_PER_HOUR).alias("products_per_second")
        totals = _accumulate_totals(self.table, deltas, batch.id).select(
            "*", rate, estimated_revenue()
        )
        self.table.upsert(totals, batch.id, deleted=F.col("total_products") == 0)

    def read(self) -> DataFrame:
        """Return one row per window with at least one silver event."""
        return self.table.read()


class LiveTrendingProducts:
    """The most ordered products per UTC day, with their previous-day counts."""

    _SCHEMA = """
        sales_date date, sales_rank int, product_id bigint, total_product_events bigint,
        previous_day_events bigint
    """

    def __init__(self, spark: SparkSession, root: str, size: int = 5):
        self._size = size
        sales_schema = "sales_date date, product_id bigint, events bigint"
        self._sales = BatchTable(
            spark,
            f"{root}/daily_product_sales",
            sales_schema,
            key=["sales_date", "product_id"],
        )
        self.table = BatchTable(spark, f"{root}/trending_products", self._SCHEMA)

    def apply(self, batch: SilverBatch) -> None:
        """Recompute rankings for each affected day and the next day, whose previous-day counts depend on it."""
        day = F.col("sales_date")
        deltas = batch.changes.select(
            utc_date("msg_timestamp"), "product_id", "change"
        ).toDF(*self._sales.schema.names)
        affected_days = [
            row[0]
            for row in deltas.select(F.explode(F.array(day, day + 1)))
            .distinct()
            .collect()
        ]
        self._sales.upsert(
            _accumulate_totals(self._sales, deltas, batch.id, day.isin(affected_days)),
            batch.id,
            F.col("events") == 0,
        )

        sales = self._sales.read()
        rank = F.row_number().over(
            Window.partitionBy(day).orderBy(F.desc("events"), "product_id")
        )
        ranked = sales.filter(day.isin(affected_days)).select(
            day,
            rank.alias("sales_rank"),
            "product_id",
            F.col("events").alias("total_product_events"),
        )
        previous_day_sales = sales.filter(
            day.isin([date - timedelta(days=1) for date in affected_days])
        ).select(
            (day + 1).alias("sales_date"),
            "product_id",
            F.col("events").alias("previous_day_events"),
        )
        top_products = (
            ranked.filter(F.col("sales_rank") <= self._size)
            .join(previous_day_sales, ["sales_date", "product_id"], "left")
            .fillna({"previous_day_events": 0})
        )
        self.table.replace(
            self.table.read(before=batch.id)
            .filter(~day.isin(affected_days))
            .unionByName(top_products),
            batch.id,
        )

    def read(self) -> DataFrame:
        """Return the top products for each day with at least one silver event."""
        return self.table.read()
