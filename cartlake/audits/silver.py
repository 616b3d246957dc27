"""Audits of events that pass row-level validation but may conflict with each other or with the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.metrics import product_sales
from cartlake.operators.skew import join_aggregate, with_previous_row
from cartlake.schema import EVENT_KEY


def check_order_integrity(silver: DataFrame) -> DataFrame:
    """Find orders with missing or duplicate cart positions, or with conflicting order attributes across lines.

    Positions are packed into 64-bit masks, so the first aggregation typically reduces a valid order to one row.
    """
    order_versions = silver.groupBy(
        "order_id",
        "user_id",
        "order_number",
        (F.col("order_dow") * 24 + F.col("order_hour_of_day")).alias("hour_of_week"),
        F.shiftright("add_to_cart_order", 6).alias("word"),
    ).agg(
        F.count("*").alias("lines"),
        F.bit_or(F.expr("shiftleft(1L, add_to_cart_order % 64)")).alias("mask"),
    )
    position_stats = (
        order_versions.groupBy("order_id", "word")
        .agg(F.sum("lines").alias("lines"), F.bit_or("mask").alias("mask"))
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.bit_count("mask")).alias("positions"),
            F.max(F.col("word").cast("long") * 64 + F.length(F.bin("mask")) - 1).alias(
                "last_position"
            ),
        )
    )
    header_counts = order_versions.groupBy("order_id").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("order_number").alias("order_number_count"),
        F.count_distinct("hour_of_week").alias("time_count"),
    )
    return (
        position_stats.join(header_counts, "order_id")
        .withColumn("missing_positions", F.col("last_position") - F.col("positions"))
        .withColumn("surplus_lines", F.col("line_count") - F.col("positions"))
        .drop("positions", "last_position")
        .filter(
            "greatest(user_count, order_number_count, time_count) > 1 OR missing_positions + surplus_lines > 0"
        )
    )


def find_inconsistent_reorder_flags(silver: DataFrame) -> DataFrame:
    """Find order lines whose reorder flag is inconsistent with the customer's first order number for the product."""
    join_key = ["user_id", "product_id"]
    first_orders = silver.groupBy(*join_key).agg(
        F.min("order_number").alias("first_order_number")
    )
    expected_flag = (F.col("order_number") > F.col("first_order_number")).cast("int")
    return (
        join_aggregate(silver, first_orders, join_key)
        .filter(F.col("reordered") != expected_flag)
        .select(
            *EVENT_KEY,
            "user_id",
            "order_number",
            "reordered",
            expected_flag.alias("expected_reordered"),
            "first_order_number",
        )
    )


def find_missing_order_numbers(silver: DataFrame) -> DataFrame:
    """Find the ranges of order numbers missing from silver, between 1 and each customer's maximum."""
    order_numbers = silver.select("user_id", "order_number").distinct()
    previous_number = F.coalesce("previous.order_number", F.lit(0))
    return (
        with_previous_row(order_numbers, ["user_id"], ["order_number"])
        .select(
            "user_id",
            (previous_number + 1).alias("first_missing"),
            (F.col("order_number") - 1).alias("last_missing"),
            (F.col("order_number") - 1 - previous_number).alias("missing_orders"),
        )
        .filter("missing_orders > 0")
    )


def catalog_gaps(
    silver: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Find products that are sold but not in the catalog, have an unknown department or aisle, or have no sales."""

    def add_match_flag(df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, F.lit(True))

    issue = (
        F.when(F.isnull("in_catalog"), "not_in_catalog")
        .when(F.isnull("has_department"), "unknown_department")
        .when(F.isnull("has_aisle"), "unknown_aisle")
        .when(F.isnull("total_product_events"), "never_sold")
    )
    return (
        add_match_flag(products, "in_catalog")
        .join(add_match_flag(departments, "has_department"), "department_id", "left")
        .join(add_match_flag(aisles, "has_aisle"), "aisle_id", "left")
        .join(product_sales(silver), "product_id", "full")
        .select(
            "product_id", "product_name", issue.alias("issue"), "total_product_events"
        )
        .filter(F.col("issue").isNotNull())
        .fillna({"total_product_events": 0})
    )
