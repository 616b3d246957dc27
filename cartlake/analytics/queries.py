"""Entry points that run the reports against a data directory (see `cartlake.dataset`)."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import customers, orders, products, trends
from cartlake.dataset import load, load_silver, load_silver_by_order
from cartlake.workspace import create_scratch_folder


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its products sorted by cart position and its estimated value."""
    return orders.order_baskets(load_silver(spark, data_dir))


def weekday_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and hour, with totals marked by -1."""
    return orders.weekday_hour_metrics(load_silver(spark, data_dir))


def reorder_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and reorder rate by cart position."""
    return orders.reorder_by_cart_position(load_silver(spark, data_dir))


def reorder_by_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart size and reorder rate by days since the previous order."""
    return orders.reorder_by_order_gap(load_silver(spark, data_dir))


def sales_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by channel: web, app and store."""
    return orders.compute_channel_metrics(
        load_silver(spark, data_dir), load(spark, data_dir, "source_orders")
    )


def approx_cart_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cart size per hour of day, for planning picking capacity."""
    return orders.estimate_cart_size_quantiles(load_silver(spark, data_dir))


def department_aisle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by department and aisle, with subtotals and a grand total."""
    catalog = (
        load(spark, data_dir, name) for name in ("products", "aisles", "departments")
    )
    return products.department_aisle_rollup(load_silver(spark, data_dir), *catalog)


def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each aisle."""
    return products.top_products_per_aisle(
        load_silver(spark, data_dir), load(spark, data_dir, "products")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes by cumulative share, for inventory planning."""
    return products.assign_abc_classes(load_silver(spark, data_dir))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between repeat purchases of each product, for replenishment."""
    return products.compute_repurchase_intervals(load_silver(spark, data_dir))


def approx_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold product metrics with approximate distinct order and customer counts."""
    return products.approx_product_metrics(load_silver(spark, data_dir))


def customer_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase history per customer and product, for buy-again lists."""
    return customers.compute_product_history(load_silver(spark, data_dir))


def customer_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's orders, with elapsed days and the overlap between consecutive baskets."""
    return customers.build_order_timeline(load_silver_by_order(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(load_silver(spark, data_dir))


def cart_reorder_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers by cart size and reorder rate."""
    return customers.cart_reorder_density(load_silver(spark, data_dir))


def weekly_kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs and their week-over-week growth."""
    return trends.weekly_kpi_growth(load_silver(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new customers that orders in each subsequent week."""
    return trends.compute_cohort_retention(load_silver(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active customers from persisted daily sketches."""
    sketches = trends.DailyCustomerSketches(
        spark, create_scratch_folder(spark, "sketches")
    )
    sketches.update(load_silver(spark, data_dir))
    return sketches.rolling_customers()
