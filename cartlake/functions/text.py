"""Display formatting for numbers and timestamps, and UTF-8 decoding. Numbers are rounded half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(number: Column | str) -> Column:
    """Format a count with thousands separators, e.g. `1,234`."""
    return F.format_number(number, 0)


def format_money(amount: Column | str) -> Column:
    """Format an amount in whole dollars, e.g. `$1,234`."""
    return F.concat(F.lit("$"), format_count(amount))


def format_decimal(number: Column | str) -> Column:
    """Format a number with two decimal places, e.g. `1234.56`."""
    return F.replace(F.format_number(number, 2), F.lit(","))


def format_percent(share: str) -> Column:
    """Format a fraction as a percentage, e.g. `12.34%`."""
    return F.concat(format_decimal(F.col(share) * 100), F.lit("%"))


def format_run_time(timestamp: Column | str) -> Column:
    """Format a timestamp in the session time zone, e.g. `2025-06-01 14:05:09`."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss")


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(binary_col).cast("string"))
