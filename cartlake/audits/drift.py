"""Audits for distribution drift in incoming events, which row-level validation rules cannot detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_week
from cartlake.functions.numbers import sum_or_zero
from cartlake.functions.rules import is_valid
from cartlake.operators.messages import decode_events
from cartlake.operators.skew import join_aggregate
from cartlake.operators.totals import sum_column
from cartlake.workspace import materialize_all

MONITORED_FIELDS = (
    "product_id",
    "order_dow",
    "order_hour_of_day",
    "add_to_cart_order",
    "reordered",
)


def compute_value_drift(
    bronze: DataFrame, messages: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Measure the drift of valid events from the bronze baseline, per field and UTC week of the message timestamp.

    `drift` is the total variation distance. `rising_value` is the value whose share increased most, with ties
    broken by the lowest value. Share gains and losses cancel out, so only values seen that week are needed.
    Returns no rows if the baseline is empty.
    """

    def count_values(events: DataFrame, *id_cols: str) -> DataFrame:
        values = events.filter(is_valid()).unpivot(
            list(id_cols), list(fields), "field_name", "value"
        )
        return values.groupBy(values.columns).count()

    incoming = decode_events(
        messages, keep=[utc_week("msg_timestamp").alias("week_start")]
    )
    weekly, baseline = materialize_all(
        count_values(incoming, "week_start"), count_values(bronze)
    )
    baseline_total = sum_column(baseline, "count") // len(fields)

    group_key = ["week_start", "field_name"]
    with_totals = join_aggregate(
        weekly,
        weekly.groupBy(group_key).agg(F.sum("count").alias("valid_events")),
        group_key,
    )
    with_baseline = with_totals.join(
        baseline.withColumnRenamed("count", "before"), ["field_name", "value"], "left"
    )
    # Compare shares over a common denominator so that floating-point rounding cannot break ties.
    value_count, weekly_total = (
        F.col(name).cast("decimal(18, 0)") for name in ("count", "valid_events")
    )
    gain = value_count * baseline_total - F.coalesce("before", F.lit(0)) * weekly_total
    return (
        with_baseline.filter(F.lit(baseline_total > 0))
        .groupBy(*group_key, "valid_events")
        .agg(
            sum_or_zero(F.when(F.isnull("before"), F.col("count"))).alias(
                "unseen_events"
            ),
            (
                F.sum(F.greatest(gain, F.lit(0))).cast("double")
                / baseline_total
                / F.col("valid_events")
            ).alias("drift"),
            F.min(F.struct(-gain, "value"))["value"].alias("rising_value"),
        )
    )
