"""Sales and customer trends. Events have no event date, so UTC ingestion time is used instead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.analytics.products import SKETCH_PRECISION
from cartlake.functions.dates import utc_date, utc_week
from cartlake.functions.numbers import estimated_revenue
from cartlake.operators.metrics import measures
from cartlake.sources.batch_table import BatchTable

_GROWTH = {
    "orders_growth": "total_orders",
    "customers_growth": "unique_customers",
    "revenue_growth": "estimated_revenue",
    "order_value_growth": "avg_order_value",
}


def weekly_kpi_growth(silver: DataFrame) -> DataFrame:
    """Compute weekly KPIs and week-over-week growth. Growth is null if the previous calendar week had no sales."""
    weekly_kpis = (
        silver.groupBy(utc_week("ingestion_timestamp").alias("week_start"))
        .agg(*measures("total_orders", "unique_users", "total_products"))
        .withColumnRenamed("unique_users", "unique_customers")
        .select("*", estimated_revenue())
        .withColumn(
            "avg_order_value", F.col("estimated_revenue") / F.col("total_orders")
        )
    )
    previous_kpis = weekly_kpis.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.struct(*_GROWTH.values()).alias("previous"),
    )
    growth_cols = [
        (F.col(kpi) / F.col("previous")[kpi] - 1).alias(name)
        for name, kpi in _GROWTH.items()
    ]
    return weekly_kpis.join(previous_kpis, "week_start", "left").select(
        *weekly_kpis.columns, *growth_cols
    )


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping customers into cohorts by the week of their first order.

    Both windows hold one row per week in each partition, so the date range bounds their size.
    """
    activity = silver.groupBy(
        "user_id", utc_week("ingestion_timestamp").alias("week")
    ).count()
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("count").alias("total_products"),
        )
        .withColumn("cohort_customers", cohort_size)
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_customers",
            "active_customers",
            "total_products",
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))
    )


class DailyCustomerSketches:
    """Persisted daily HyperLogLog sketches that can be merged to estimate distinct customers over any period."""

    _SCHEMA = "activity_date date, total_products bigint, customers binary"

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, self._SCHEMA, key=["activity_date"])

    def update(self, silver: DataFrame) -> None:
        """Upsert a sketch for each date in `silver`, which must contain complete days. Other dates are unchanged."""
        daily_sketches = silver.groupBy(
            utc_date("ingestion_timestamp").alias("activity_date")
        ).agg(
            *measures("total_products"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("customers"),
        )
        self.table.upsert(daily_sketches, self.table.next_batch())

    def rolling_customers(self, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate active customers over trailing windows of `periods` days ending on each stored date."""
        age_days = F.col("age")

        def estimate_active_customers(days: int) -> Column:
            merged_sketch = F.hll_union_agg(F.when(age_days < days, F.col("customers")))
            return F.hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

        same_day_products = F.sum(F.when(age_days == 0, F.col("total_products"))).alias(
            "total_products"
        )
        return (
            self.table.read()
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))))
            .groupBy(F.date_add("activity_date", age_days).alias("activity_date"))
            .agg(same_day_products, *map(estimate_active_customers, periods))
            .filter(F.col("total_products").isNotNull())
        )
