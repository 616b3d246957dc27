"""Daily demand forecasting per department, based on recent level and weekly seasonality."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import ratio_or_zero, sum_or_zero
from cartlake.operators.catalog import with_catalog
from cartlake.workspace import materialize

DAYS_PER_WEEK = 7


class SmoothingParams(NamedTuple):
    """The weekly decay factor and the weight of department-level versus shop-wide seasonality."""

    decay: float
    own_pattern: float


# The first entry is the default when the history is too short for validation.
SMOOTHING_GRID = [
    SmoothingParams(*values)
    for values in product((0.85, 0.95, 0.7, 0.4, 0.05), (0.5, 0.0, 1.0))
]


def forecast_demand(
    silver: DataFrame, products: DataFrame, horizon: int = 14, backtest: bool = True
) -> DataFrame:
    """Forecast `horizon` days from prior data: the last days of silver in a `backtest`, otherwise the days that follow.

    Smoothing parameters are chosen by grid search on the `horizon` days before the forecast window.
    The naive forecast repeats the last observed week.
    """
    day = F.unix_date(utc_date("ingestion_timestamp")).alias("day")
    demand = materialize(
        with_catalog(silver, products, "department_id")
        .groupBy("department_id", day)
        .count()
    )
    first_day, last_day = demand.agg(F.min("day"), F.max("day")).fillna(0).first()
    cutoff_day = last_day + 1 - (horizon if backtest else 0)

    validation_forecasts = _forecast_candidates(
        demand, first_day, cutoff_day - horizon, horizon, SMOOTHING_GRID
    )
    error = F.round(
        F.sum(F.abs(F.col("forecast_products") - F.col("actual_products"))), 6
    ).alias("error")
    best = (
        validation_forecasts.groupBy("candidate")
        .agg(error)
        .orderBy("error", "candidate")
        .first()
    )

    return _forecast_candidates(
        demand,
        first_day,
        cutoff_day,
        horizon,
        [SMOOTHING_GRID[best.candidate if best else 0]],
    ).select(
        "department_id",
        F.date_from_unix_date("day").alias("forecast_date"),
        F.when(F.col("day") <= last_day, F.col("actual_products")).alias(
            "actual_products"
        ),
        "naive_products",
        "forecast_products",
    )


def _forecast_candidates(
    demand: DataFrame,
    first_day: int,
    cutoff_day: int,
    horizon: int,
    candidates: list[SmoothingParams],
) -> DataFrame:
    """Forecast `horizon` days from `cutoff_day` for each candidate, using only earlier data."""
    baseline = F.col("usual")
    department_weight = F.col("smoothing.own_pattern")

    def sum_baseline(*partition_cols: str) -> Column:
        return F.sum(baseline).over(Window.partitionBy("candidate", *partition_cols))

    pooled_forecast = sum_baseline("department_id") * ratio_or_zero(
        sum_baseline("weekday"), sum_baseline()
    )
    forecast_days = F.sequence(
        cutoff_day + F.col("weekday"),
        F.lit(cutoff_day + horizon + DAYS_PER_WEEK),
        F.lit(DAYS_PER_WEEK),
    )
    return (
        _compute_weekday_baselines(demand, first_day, cutoff_day, candidates)
        .withColumn(
            "forecast_products",
            department_weight * baseline + (1 - department_weight) * pooled_forecast,
        )
        .withColumn("day", F.explode(forecast_days))
        .filter(F.col("day") < cutoff_day + horizon)
        .join(
            demand.withColumnRenamed("count", "actual_products"),
            ["department_id", "day"],
            "left",
        )
        .fillna({"actual_products": 0})
    )


def _compute_weekday_baselines(
    demand: DataFrame,
    first_day: int,
    cutoff_day: int,
    candidates: list[SmoothingParams],
) -> DataFrame:
    """Compute the baseline (`usual`) and latest demand before `cutoff_day` per candidate, department and weekday.

    All seven weekdays are returned, numbered as offsets from `cutoff_day`. The baseline is an exponentially
    weighted mean over all weeks since `first_day`, including those with no sales, which have no input row.
    """
    history = demand.filter(F.col("day") < cutoff_day).withColumn(
        "weekday", F.pmod(F.col("day") - cutoff_day, F.lit(DAYS_PER_WEEK))
    )
    all_weekdays = history.select(
        "department_id", F.explode(F.lit(list(range(DAYS_PER_WEEK)))).alias("weekday")
    ).distinct()
    param_structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in params._asdict().items())
        )
        for params in candidates
    ]

    decay = F.col("smoothing.decay")
    lag_weeks = F.floor((cutoff_day - 1 - F.col("day")) / DAYS_PER_WEEK)
    observed_weeks = F.floor(
        (cutoff_day + F.col("weekday") - first_day) / DAYS_PER_WEEK
    )
    total_weight = (1 - F.pow(decay, observed_weeks)) / (1 - decay)
    return (
        history.unionByName(all_weekdays, allowMissingColumns=True)
        .select(
            "*", F.posexplode(F.array(param_structs)).alias("candidate", "smoothing")
        )
        .groupBy("candidate", "smoothing", "department_id", "weekday")
        .agg(
            ratio_or_zero(
                F.sum(F.col("count") * F.pow(decay, lag_weeks)), total_weight
            ).alias("usual"),
            sum_or_zero(F.when(lag_weeks == 0, F.col("count"))).alias("naive_products"),
        )
    )
