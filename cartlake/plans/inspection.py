"""Read-only jobs: layer validation and the dashboard."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.numbers import AVERAGE_PRICE
from cartlake.operators import reports
from cartlake.operators.quality import layer_stats
from cartlake.plans.lake import GOLD_TABLES, QUALITY_TABLE, Lake
from cartlake.sources.tables import read_table

OVERVIEW_PRODUCT_LIMIT = 5


def validate_layers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the size, schema and sample rows of the five layers. Raises if any is missing or unreadable."""
    return layer_stats(
        {
            "BRONZE": read_table(spark, lake.bronze, lake.table_format),
            "SILVER": read_table(spark, lake.silver, lake.table_format),
            "GOLD - PRODUCT": lake.report_table(spark, "product_metrics"),
            "GOLD - CUSTOMER": lake.report_table(spark, "customer_metrics"),
            "GOLD - HOURLY": lake.report_table(spark, "hourly_metrics"),
        }
    )


def dashboard_panels(
    spark: SparkSession,
    lake: Lake,
    names: Sequence[str] = (),
    price: float = AVERAGE_PRICE,
) -> dict[str, DataFrame]:
    """Return the data for the named dashboard panels (default: all) from the current gold and quality tables.

    Raises if any table is missing, even one the requested panels do not use, to avoid a partial dashboard.
    """
    product, customer, hourly = (lake.report_table(spark, name) for name in GOLD_TABLES)
    quality = lake.report_table(spark, QUALITY_TABLE)
    panels = {
        "tiles": partial(reports.dashboard_tiles, hourly, customer, quality, price),
        "hourly_volume": partial(reports.hourly_volume, hourly),
        "insights": partial(reports.key_insights, hourly, quality),
        "overview_products": partial(
            reports.top_products, product, OVERVIEW_PRODUCT_LIMIT, price
        ),
        "reorder_mix": partial(reports.reorder_mix, hourly),
        "top_products": partial(reports.top_products, product, price=price),
        "top_customers": partial(reports.top_customers, customer),
        "cart_vs_reorder": partial(reports.cart_vs_reorder, customer),
        "quality": partial(quality.orderBy, "metric_name"),
    }
    return {name: panels[name]() for name in names or panels}
