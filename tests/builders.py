"""Builders for small synthetic test rows, files and DataFrames."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.dataset import TABLE_SCHEMAS, table_path
from cartlake.schema import BRONZE, EVENT_FIELDS

START = datetime(2025, 3, 2, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `START`, a Sunday at midnight UTC."""
    return START + timedelta(**offset)


def make_event(
    order_id: int | None = 1,
    product_id: int | None = 100,
    position: int | None = 1,
    **overrides
) -> dict:
    """Build a bronze row from valid defaults and any `overrides`."""
    return {
        "order_id": order_id,
        "user_id": 10,
        "product_id": product_id,
        "order_number": 1,
        "order_dow": 0,
        "order_hour_of_day": 8,
        "days_since_prior_order": None,
        "add_to_cart_order": position,
        "reordered": 0,
        "ingestion_timestamp": START,
    } | overrides


def make_cart(order_id: int, products: Iterable[int], **overrides) -> list[dict]:
    """Build the events for one order."""
    return [
        make_event(order_id, product, position, **overrides)
        for position, product in enumerate(products, start=1)
    ]


def make_message(
    offset: int,
    payload: dict | bytes | None,
    sent_at: datetime = START,
    partition: int = 0,
) -> dict:
    """Build a message from an event or raw bytes."""
    key = None
    if isinstance(payload, dict):
        key = str(payload["order_id"]).encode()
        payload = json.dumps({name: payload[name] for name in EVENT_FIELDS}).encode()
    return {
        "msg_key": key,
        "msg_value": payload,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": sent_at,
    }


def make_inbox_file(path: str, text: str) -> dict:
    """Build a row representing a file in a landing folder."""
    return {
        "file_path": path,
        "folder": path.partition("/")[0],
        "modified_at": START,
        "file_text": text,
    }


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = BRONZE
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path | str, rows: list[dict], schema: StructType) -> None:
    """Write rows to one Parquet file atomically, so a running stream never sees a partial file."""
    temp_path = Path(path).with_name("_unfinished")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset to `folder`, creating empty tables for any not given."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only `columns`."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
