"""Tests that erasure removes a customer from every data file and matches a rebuild without that customer."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cartlake.operators.metrics import union_gold_tables
from cartlake.plans import erasure
from cartlake.plans.compaction import CompactedBronze
from cartlake.plans.lake import GOLD_TABLES, Lake
from cartlake.plans.rebuild import read_bronze, rebuild_layers
from cartlake.schema import BRONZE, ERASURE_REQUEST, EVENT_FIELDS, MESSAGE
from cartlake.sources.tables import read_table
from tests.builders import at, make_cart, make_event, make_df, tuples, write_rows

# Customer 1 requests erasure. Two of their events (one valid, one invalid) take precedence over
# customer 2's duplicates during deduplication, which keeps those duplicates out of silver.
EVENTS = [
    *make_cart(1, [100, 101, 102], user_id=1, order_hour_of_day=3),
    make_event(1, 100, user_id=2, reordered=1),
    make_event(2, 101, user_id=1, order_dow=9),
    *make_cart(2, [101, 100], user_id=2),
    make_event(3, user_id=None, ingestion_timestamp=at(days=1)),
]
REQUESTS = [{"user_id": user_id} for user_id in (1, 1, None, 99)]


def snapshot_lake(spark, lake: Lake) -> list:
    layers = (
        tuples(read_table(spark, path), *EVENT_FIELDS)
        for path in (lake.bronze, lake.silver)
    )
    return [
        *layers,
        tuples(
            union_gold_tables(
                {name: lake.report_table(spark, name) for name in GOLD_TABLES}
            )
        ),
    ]


def assert_erased(spark, lake: Lake) -> None:
    for file in Path(lake.root).rglob("part-*.parquet"):
        assert 1 not in pq.ParquetFile(file).read().to_pydict().get("user_id", []), file
    erased_snapshot = snapshot_lake(spark, lake)
    assert [len(rows) for rows in erased_snapshot] == [4, 3, 4]
    rebuild_layers(spark, lake)
    assert snapshot_lake(spark, lake) == erased_snapshot


def test_erasure_rerun_recovers_from_failed_overwrite(spark, tmp_path, monkeypatch):
    lake = Lake(str(tmp_path / "lake"))
    requests_df = make_df(spark, REQUESTS, ERASURE_REQUEST)
    original_write = erasure._write
    for name, events in (("first", EVENTS[:2]), ("second", EVENTS[2:])):
        write_rows(tmp_path / "small" / f"{name}.parquet", events, BRONZE)
        CompactedBronze(spark, lake.bronze).compact(
            read_bronze(spark, tmp_path / "small")
        )
    rebuild_layers(spark, lake)

    def truncate_silver_and_fail(df, location, mode):
        original_write(
            df.limit(0) if location.path == lake.silver else df, location, mode
        )
        if location.path == lake.silver:
            raise OSError("a failure that the test makes up")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="makes up"):
        patch.setattr(erasure, "_write", truncate_silver_and_fail)
        erasure.erase_customers(spark, lake, requests_df)
    for _ in range(2):
        erasure.erase_customers(spark, lake, requests_df)
    assert_erased(spark, lake)
    assert CompactedBronze(spark, lake.bronze).read().count() == 4
