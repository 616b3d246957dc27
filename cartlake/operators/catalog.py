"""Enrichment of products with department and aisle attributes from the catalog.

No broadcast hints are used: Spark broadcasts the catalog when its measured size is small enough, and
otherwise falls back to a shuffle join and splits skewed partitions.
"""

from pyspark.sql import DataFrame

# Sentinel department or aisle ID for products that have none or are missing from the catalog.
UNKNOWN_ID = -1


def with_catalog(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Left join the given catalog columns on `product_id`, filling missing IDs with `UNKNOWN_ID`."""
    enriched = df.join(products.select("product_id", *columns), "product_id", "left")
    return enriched.fillna(
        UNKNOWN_ID, [name for name in columns if name.endswith("_id")]
    )
