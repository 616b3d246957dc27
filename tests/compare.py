"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.statements import inline_dependencies

# Plan small inputs like large ones: no partition coalescing and no automatic broadcast joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(scale: str) -> str:
    """Return the test data folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a self-contained query in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in query:
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def select(folder: str, query: str) -> list[tuple]:
    """Return the rows of a SELECT that may reference the library's SQL statements by name."""
    return [
        tuple(row.values())
        for row in run_sql(folder, inline_dependencies(query)).to_pylist()
    ]


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    actual_table = _normalize_table(actual.toArrow())
    expected_table = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip engine-specific type details: time zones and list element names."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (2, round(value, 6))
        return (2, value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
