"""Bronze-to-silver reconciliation, data quality metrics and layer profiling."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import utc_date
from cartlake.functions.numbers import ratio_or_zero, sum_or_zero
from cartlake.functions.rules import is_valid, quality_status
from cartlake.functions.text import format_run_time
from cartlake.operators.cleaning import stamp
from cartlake.operators.totals import combine_single_row_frames
from cartlake.schema import ID_FIELDS
from cartlake.sources.folders import union_by_name

JOB_NAME = "cartlake"
JOB_LAYER = "bronze_to_silver"
NULL_METRICS = tuple(f"null_{name}_count" for name in ID_FIELDS)
METRIC_NAMES = (
    "bronze_record_count",
    "silver_record_count",
    "duplicate_record_count",
    *NULL_METRICS,
)


def null_id_counts() -> list[Column]:
    """Return aggregate expressions that count null order, customer and product ids."""
    return [
        F.count_if(F.isnull(name)).alias(metric)
        for name, metric in zip(ID_FIELDS, NULL_METRICS)
    ]


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row with the six quality metrics and `quality_status`, scanning each layer once.

    `duplicate_record_count` counts all rows dropped between bronze and silver, including invalid rows.
    """
    counts = combine_single_row_frames(
        bronze.agg(F.count("*").alias("bronze_record_count"), *null_id_counts()),
        silver.agg(F.count("*").alias("silver_record_count")),
    )
    dropped_count = F.col("bronze_record_count") - F.col("silver_record_count")
    return counts.withColumn("duplicate_record_count", dropped_count).select(
        *METRIC_NAMES, quality_status("silver_record_count").alias("quality_status")
    )


def quality_metrics(
    bronze: DataFrame,
    silver: DataFrame,
    job_name: str = JOB_NAME,
    at: datetime | None = None,
) -> DataFrame:
    """Build the quality table: one row per metric, with the job name, status and run time."""
    metrics = reconcile_layers(bronze, silver).unpivot(
        "quality_status", list(METRIC_NAMES), "metric_name", "metric_value"
    )
    return stamp(metrics, "run_time", at).select(
        "metric_name",
        "metric_value",
        F.lit(job_name).alias("job_name"),
        F.lit(JOB_LAYER).alias("job_layer"),
        "quality_status",
        format_run_time("run_time").alias("created_at"),
    )


def pivot_quality_metrics(quality: DataFrame) -> DataFrame:
    """Pivot the quality table to one row with a column per metric. Missing metrics default to 0."""
    values = {
        name: F.when(F.col("metric_name") == name, F.col("metric_value"))
        for name in METRIC_NAMES
    }
    return quality.agg(
        *(sum_or_zero(value).alias(name) for name, value in values.items())
    )


def quality_score(quality: DataFrame) -> DataFrame:
    """Return the metrics as one row, adding the total null id count and the silver-to-bronze row ratio."""
    valid_rate = ratio_or_zero("silver_record_count", "bronze_record_count")
    return pivot_quality_metrics(quality).withColumns(
        {
            "null_records": sum(map(F.col, NULL_METRICS)),
            "valid_rate": valid_rate,
            "valid_rate_capped": F.least(valid_rate, F.lit(1.0)),
        }
    )


def daily_quality(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute quality metrics per UTC ingestion date, counting invalid and duplicate rows separately."""
    ingestion_date = utc_date("ingestion_timestamp").alias("ingestion_date")
    bronze_counts = bronze.groupBy(ingestion_date).agg(
        F.count("*").alias("bronze_record_count"),
        F.count_if(~is_valid()).alias("invalid_record_count"),
        *null_id_counts(),
    )
    silver_counts = silver.groupBy(ingestion_date).agg(
        F.count("*").alias("silver_record_count")
    )
    daily_counts = bronze_counts.join(silver_counts, "ingestion_date", "left").fillna(
        {"silver_record_count": 0}
    )
    return daily_counts.select(
        "ingestion_date",
        "bronze_record_count",
        "silver_record_count",
        "invalid_record_count",
        F.expr(
            "bronze_record_count - silver_record_count - invalid_record_count AS repeated_record_count"
        ),
        *NULL_METRICS,
        ratio_or_zero("silver_record_count", "bronze_record_count").alias("valid_rate"),
        quality_status("silver_record_count").alias("quality_status"),
    )


def layer_preview(layer: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return one row with a layer's schema as text and up to `sample_size` rows as JSON objects."""
    schema_text = ", ".join(f"{name} {dtype}" for name, dtype in layer.dtypes)
    return layer.limit(sample_size).agg(
        F.lit(schema_text).alias("schema_text"),
        F.count("*").cast("int").alias("sample_count"),
        F.collect_list(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).alias(
            "sample_rows"
        ),
    )


def layer_stats(layers: Mapping[str, DataFrame], sample_size: int = 5) -> DataFrame:
    """Return one row per layer with its row count, column count, schema and sample rows."""

    def profile_layer(name: str, layer: DataFrame) -> DataFrame:
        counts = layer.agg(
            F.lit(name).alias("layer"),
            F.count("*").alias("row_count"),
            F.lit(len(layer.columns)).alias("column_count"),
        )
        return combine_single_row_frames(counts, layer_preview(layer, sample_size))

    return union_by_name(profile_layer(name, layer) for name, layer in layers.items())
