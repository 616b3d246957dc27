"""Gold aggregations: exact sales metrics by product, customer and hour of day.

Spark computes distinct counts by first adding the counted column to the grouping key, which
distributes a hot key across partitions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import avg_cart_size, reorder_rate
from cartlake.sources.folders import union_by_name

# Aggregate expressions over silver, shared so that each metric has the same definition in every table.
MEASURES = {
    "total_orders": "count(DISTINCT order_id)",
    "unique_users": "count(DISTINCT user_id)",
    "total_products": "count(*)",
    "total_product_events": "count(*)",
    "total_reorders": "sum(reordered)",
}
GOLD_METRIC_COLUMNS = (
    "total_orders",
    "unique_users",
    "total_products",
    "total_reorders",
    "avg_cart_size",
    "reorder_rate",
)


def measures(*names: str) -> list[Column]:
    """Return an aliased aggregate expression for each named measure."""
    return [F.expr(f"{MEASURES[name]} AS {name}") for name in names]


def product_sales(silver: DataFrame) -> DataFrame:
    """Count order lines per product."""
    return silver.groupBy("product_id").agg(*measures("total_product_events"))


def product_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate orders, customers, reorders and order lines by product."""
    return (
        silver.groupBy("product_id")
        .agg(
            *measures(
                "total_orders", "unique_users", "total_reorders", "total_product_events"
            )
        )
        .select("*", reorder_rate("total_product_events"))
    )


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate orders, products, reorders and average cart size by customer."""
    return (
        silver.groupBy("user_id")
        .agg(*measures("total_orders", "total_products", "total_reorders"))
        .select("*", avg_cart_size(), reorder_rate())
    )


def hourly_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate sales by hour of day across all dates, sorted by hour."""
    return (
        silver.groupBy("order_hour_of_day")
        .agg(
            *measures(
                "total_orders", "total_products", "total_reorders", "unique_users"
            )
        )
        .select("*", reorder_rate())
        .orderBy("order_hour_of_day")
    )


def union_gold_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three gold tables, keyed by `table_name` and `group_id`. Missing metrics are null."""

    def normalize_schema(name: str, table: DataFrame) -> DataFrame:
        key_cols = {"table_name": F.lit(name), "group_id": table[0].cast("long")}
        return table.withColumns(key_cols).withColumnRenamed(
            "total_product_events", "total_products"
        )

    return union_by_name(map(normalize_schema, tables, tables.values())).select(
        "table_name", "group_id", *GOLD_METRIC_COLUMNS
    )
