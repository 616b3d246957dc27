"""Ratio, revenue and checksum expressions. None raises on division by zero, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Events carry no prices, so revenue is estimated at this average price per product.
AVERAGE_PRICE = 24.99


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the ratio rounded half up, or null if the denominator is zero."""
    return F.round(F.try_divide(numerator, denominator), scale)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or zero if the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def reorder_rate(product_count_col: str = "total_products") -> Column:
    """Return `total_reorders` divided by the product count, rounded to four decimal places."""
    return rounded_ratio("total_reorders", product_count_col, 4).alias("reorder_rate")


def avg_cart_size() -> Column:
    """Return `total_products` divided by `total_orders`, rounded to two decimal places."""
    return rounded_ratio("total_products", "total_orders", 2).alias("avg_cart_size")


def estimated_revenue(
    product_count_col: str = "total_products", price: float = AVERAGE_PRICE
) -> Column:
    """Estimate revenue as product count times price. Multiplying last keeps it independent of summation order."""
    return (F.col(product_count_col) * float(price)).alias("estimated_revenue")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return F.when(F.abs(number) < float("inf"), number)


def row_checksum(*columns: str) -> Column:
    """Hash a row into a type wide enough to sum without overflow. The sum is an order-independent table checksum."""
    return F.xxhash64(*columns).cast("decimal(38, 0)")
