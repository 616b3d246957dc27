"""Whole-table figures, put together without joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import sum_or_zero
from cartlake.sources.folders import union_by_name


def combine_single_row_frames(*figures: DataFrame) -> DataFrame:
    """One row with all columns of the given frames, which have at most one row each."""
    stacked = union_by_name(figures)
    return stacked.selectExpr(*(f"max({name}) AS {name}" for name in stacked.columns))


def row_counts(tables: Mapping[str, DataFrame], label: str = "stage") -> DataFrame:
    """One row per table: its name in the `label` column, and its `row_count`."""
    return union_by_name(
        rows.agg(F.lit(name).alias(label), F.count("*").alias("row_count"))
        for name, rows in tables.items()
    )


def sum_column(rows: DataFrame, column: str) -> int | float:
    """A column's sum as a number. This runs a job, so `rows` should be stored or cached."""
    return rows.agg(sum_or_zero(column)).first()[0]
