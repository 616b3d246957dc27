"""Event validation rules shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL predicate for each required field, in column order. `days_since_prior_order` is optional and unconstrained.
RULES = {
    "order_id": "IS NOT NULL",
    "user_id": "IS NOT NULL",
    "product_id": "IS NOT NULL",
    "order_number": "> 0",
    "order_dow": "BETWEEN 0 AND 6",
    "order_hour_of_day": "BETWEEN 0 AND 23",
    "add_to_cart_order": "> 0",
    "reordered": "IN (0, 1)",
}

# The source system caps `days_since_prior_order` at this value.
MAX_GAP_DAYS = 30


def satisfies_rules(*fields: str) -> Column:
    """Check that all the given fields are non-null and in range. The result is never null, so it is safe to negate."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} {RULES[name]}" for name in fields)
    )


def is_valid() -> Column:
    """Check that an event passes every validation rule."""
    return satisfies_rules(*RULES)


def failed_fields() -> Column:
    """Return the comma-separated names of fields that fail validation, or an empty string for a valid event."""
    return F.concat_ws(",", *(F.when(~satisfies_rules(name), name) for name in RULES))


def plausible_gap() -> Column:
    """Return `days_since_prior_order` if it is within the source system's range, otherwise null."""
    gap_days = F.col("days_since_prior_order")
    return F.when(gap_days.between(0, MAX_GAP_DAYS), gap_days)


def quality_status(
    valid_count_col: str, null_order_id_count_col: str = "null_order_id_count"
) -> Column:
    """Return SUCCESS if at least one row is valid and no order id is null, otherwise FAILED."""
    return F.when(
        (F.col(valid_count_col) > 0) & (F.col(null_order_id_count_col) == 0), "SUCCESS"
    ).otherwise("FAILED")
