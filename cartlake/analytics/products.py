"""Product analytics: catalog rollups, sales rankings and repurchase intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import estimated_revenue, reorder_rate
from cartlake.operators.catalog import with_catalog
from cartlake.operators.metrics import measures, product_sales
from cartlake.operators.skew import running_totals
from cartlake.operators.totals import sum_column

# HyperLogLog sketches with 2 ** 14 registers take 8 KB at most and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def department_aisle_rollup(
    silver: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Roll up sales by department and aisle, with exact distinct counts at every grain."""
    grain = (
        F.when(F.isnull("department_id"), "total")
        .when(F.isnull("aisle_id"), "department")
        .otherwise("aisle")
    )
    return (
        with_catalog(silver, products, "department_id", "aisle_id")
        .rollup("department_id", "aisle_id")
        .agg(
            *measures(
                "total_orders", "unique_users", "total_products", "total_reorders"
            )
        )
        .join(departments, "department_id", "left")
        .join(aisles, "aisle_id", "left")
        .select(
            grain.alias("grain"),
            "department_id",
            "department",
            "aisle_id",
            "aisle",
            "total_orders",
            "unique_users",
            "total_products",
            reorder_rate(),
            estimated_revenue(),
        )
    )


def top_products_per_aisle(
    silver: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each aisle's top `k` products and their share of its sales. Tasks emit only their local top `k`."""
    sales = with_catalog(product_sales(silver), products, "aisle_id", "product_name")
    aisle_totals = sales.groupBy("aisle_id").agg(
        F.sum("total_product_events").alias("aisle_events")
    )
    rank_window = Window.partitionBy("aisle_id").orderBy(
        F.desc("total_product_events"), "product_id"
    )
    return (
        sales.withColumn("aisle_rank", F.row_number().over(rank_window))
        .filter(F.col("aisle_rank") <= k)
        .join(aisle_totals, "aisle_id")
        .withColumn(
            "aisle_share", F.col("total_product_events") / F.col("aisle_events")
        )
        .select(
            "aisle_id",
            "aisle_rank",
            "product_id",
            "product_name",
            "total_product_events",
            "aisle_share",
        )
    )


def assign_abc_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by sales and assign ABC classes.

    A product is in class A or B if the cumulative share of higher-ranked products is below that class's threshold.
    """
    event_count = F.col("total_product_events")
    sort_cols = [event_count.desc(), "product_id"]
    ranked = running_totals(
        product_sales(silver), [], sort_cols, sales_rank=F.lit(1), so_far=event_count
    )
    total = sum_column(ranked, "total_product_events")
    preceding_x100 = (F.col("so_far") - event_count) * 100
    abc_class = (
        F.when(preceding_x100 < a_percent * total, "A")
        .when(preceding_x100 < b_percent * total, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        event_count,
        "sales_rank",
        F.try_divide("so_far", F.lit(total)).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_repurchase_intervals(silver: DataFrame) -> DataFrame:
    """Compute each product's exact mean and median days between purchases by the same customer.

    The date range bounds both the window partition size and the distinct values buffered for the median.
    """
    day = F.unix_date(utc_date("ingestion_timestamp"))
    purchase_window = Window.partitionBy("user_id", "product_id").orderBy("day")
    return (
        silver.select("user_id", "product_id", day.alias("day"))
        .distinct()
        .select(
            "product_id",
            (F.col("day") - F.lag("day").over(purchase_window)).alias("days"),
            F.row_number().over(purchase_window).alias("purchase"),
        )
        .filter("purchase > 1")
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("purchase") == 2).alias("repeat_customers"),
            F.count("*").alias("interval_count"),
            F.avg("days").alias("mean_days"),
            F.median("days").alias("median_days"),
        )
    )


def approx_product_metrics(
    silver: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute gold product metrics with approximate order and customer counts, in one shuffle of bounded sketches."""

    def estimate_distinct_count(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, precision))

    return (
        silver.groupBy("product_id")
        .agg(
            estimate_distinct_count("order_id").alias("approx_orders"),
            estimate_distinct_count("user_id").alias("approx_users"),
            *measures("total_reorders", "total_product_events"),
        )
        .select("*", reorder_rate("total_product_events"))
    )
