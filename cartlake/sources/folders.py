"""Read folders of CSV or Parquet files with differing schemas."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from cartlake.functions.cells import cast_cell
from cartlake.sources.csv_files import CSV_DIALECT
from cartlake.sources.location import Location
from cartlake.sources.tables import MissingInputError
from cartlake.workspace import materialize

# Placeholders that spreadsheets and scripts write for missing values, matched case-insensitively.
NULL_PLACEHOLDERS = ("", "#n/a", "n/a", "na", "nan", "none", "null")

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Conflicting numeric types are promoted to the widest type; other conflicting types are cast to string.
    """
    dfs, col_types = list(dfs), defaultdict(set)
    for field in (
        field for df in dfs for field in df.schema if field.dataType != NullType()
    ):
        col_types[field.name].add(
            NumericType
            if isinstance(field.dataType, NumericType)
            else type(field.dataType)
        )

    def cast_conflicts(df: DataFrame) -> DataFrame:
        string_cols = {
            name: _quoted_column(name).cast("string")
            for name in df.columns
            if len(col_types[name]) > 1
        }
        return df.withColumns(string_cols) if string_cols else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(cast_conflicts, dfs),
    )


def read_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder's `*.csv` files, or its `*.parquet` files if there are none, matching columns by name.

    Without a `schema`, the result includes all columns from all files, each with a type that fits all its values.
    In numeric and boolean CSV columns, placeholders such as `n/a` become null.
    """
    folder = Location(spark, path)
    if not folder.exists():
        raise MissingInputError(f"The folder {path} does not exist")
    if folder.count("*.csv"):
        raw_df = _read_csv_as_strings(spark, folder.path)
        csv_schema = _infer_types(raw_df) if schema is None else schema
        missing_cols = {
            name: F.lit(None).cast("string")
            for name in csv_schema.names
            if name not in raw_df.columns
        }
        typed_cols = (
            cast_cell(_quoted_column(field.name), field.dataType).alias(field.name)
            for field in csv_schema
        )
        return raw_df.withColumns(missing_cols).select(*typed_cols)
    if not folder.count("*.parquet"):
        raise MissingInputError(
            f"The folder {path} holds neither CSV nor Parquet files"
        )
    if schema is not None:
        return spark.read.schema(schema).parquet(
            folder.path, pathGlobFilter="*.parquet"
        )
    return _read_merged_parquet(spark, folder)


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, named by each file's header. Only distinct headers are collected to the driver."""
    lines_df = (
        spark.read.text(path, pathGlobFilter="*.csv")
        .filter((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(
            "value",
            "_metadata.file_name",
            F.monotonically_increasing_id().alias("position"),
        )
    )
    files_df = materialize(
        lines_df.groupBy("file_name").agg(F.min_by("value", "position").alias("header"))
    )
    headers = (
        files_df.groupBy("header")
        .agg(F.min("file_name").alias("first"))
        .orderBy("first")
        .collect()
    )
    columns_by_header = {header: next(csv.reader([header])) for header, _ in headers}
    if not columns_by_header:
        raise MissingInputError(f"All CSV files in {path} are empty")

    col_exprs = defaultdict(list)
    for header, names in columns_by_header.items():
        for index, name in enumerate(names):
            col_exprs[name].append(
                F.when(F.col("header") == header, F.col(f"cell{index}"))
            )
    raw_schema = ", ".join(
        f"cell{index} string"
        for index in range(max(map(len, columns_by_header.values())))
    )
    df = spark.read.csv(path, raw_schema, pathGlobFilter="*.csv", **CSV_DIALECT).select(
        "*", "_metadata.file_name"
    )
    return df.join(files_df, "file_name").select(
        *(F.coalesce(*exprs).alias(name) for name, exprs in col_exprs.items())
    )


def _infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type for each column that preserves all values except null placeholders."""
    dtypes: list[DataType] = [LongType(), DoubleType(), BooleanType()]

    def can_cast(name: str, dtype: DataType) -> Column:
        value = F.lower(F.trim(_quoted_column(name)))
        is_valid = (
            value.isin("true", "false")
            if dtype == BooleanType()
            else cast_cell(_quoted_column(name), dtype).isNotNull()
        )
        return F.count_if(~value.isin(*NULL_PLACEHOLDERS) & ~is_valid) == 0

    cast_checks = df.agg(
        *(F.array(*(can_cast(name, dtype) for dtype in dtypes)) for name in df.columns)
    ).first()
    schema = StructType()
    for name, castable in zip(df.columns, cast_checks):
        schema.add(
            name, dtypes[castable.index(True)] if any(castable) else StringType()
        )
    return schema


def _read_merged_parquet(spark: SparkSession, folder: Location) -> DataFrame:
    """Read Parquet files in one scan if their schemas merge, otherwise in one scan per compatible group."""

    def try_read_merged(*paths: str) -> DataFrame | None:
        try:
            return spark.read.parquet(
                *paths, mergeSchema=True, pathGlobFilter="*.parquet"
            )
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            return None

    def split_by_schema(paths: list[str]) -> Iterator[tuple[StructType, list[str]]]:
        for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
            df = try_read_merged(*half)
            yield from split_by_schema(half) if df is None else [(df.schema, half)]

    if (merged_df := try_read_merged(folder.path)) is not None:
        return merged_df
    # Files from the same write share a schema, and their names differ only in the part number.
    names = sorted(
        folder.names("[!_.]*.parquet"), key=lambda name: re.sub(r"^part-\d+", "", name)
    )
    paths_by_schema = defaultdict(list)
    for schema, paths in split_by_schema(
        [(folder / _GLOB_CHARACTER.sub(r"\\\g<0>", name)).path for name in names]
    ):
        paths_by_schema[schema] += paths
    return union_by_name(
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    )
