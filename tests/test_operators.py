"""Test the core operators on a bronze table small enough to verify by hand."""

import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.dataset import load, load_silver
from cartlake.operators import events, messages, metrics, quality, reports
from cartlake.operators.cleaning import get_quarantined_events, clean_silver
from cartlake.schema import BRONZE, EVENT, EVENT_FIELDS, MESSAGE, ORDER, ORDER_LINE
from tests.builders import START, at, make_event, make_df, make_message, tuples
from tests.compare import assert_same_rows, select
from tests.messy import BAD_PAYLOADS

SECOND_ORDER = {
    "order_number": 2,
    "order_dow": 6,
    "order_hour_of_day": 23,
    "reordered": 1,
}
BRONZE_ROWS = [
    make_event(1, 100, 1),
    make_event(1, 101, 2),
    make_event(1, 101, 2),
    make_event(2, 100, 1, **SECOND_ORDER),
    make_event(2, 100, 2, **SECOND_ORDER),
    make_event(3, 100, 1, user_id=11, order_hour_of_day=0),
    make_event(3, 102, 2, user_id=11),
    make_event(None, user_id=None),
    make_event(4, None),
    make_event(5, order_number=0),
    make_event(6, order_dow=7),
    make_event(7, order_hour_of_day=24),
    make_event(8, position=0),
    make_event(9, reordered=2),
    {"ingestion_timestamp": START},
]


@pytest.fixture(scope="module")
def bronze(spark):
    return make_df(spark, BRONZE_ROWS)


@pytest.fixture(scope="module")
def silver(bronze):
    return clean_silver(bronze)


def test_gold_tables(silver):
    assert tuples(metrics.product_metrics(silver)) == [
        (100, 3, 2, 2, 4, 0.5),
        (101, 1, 1, 0, 1, 0.0),
        (102, 1, 1, 0, 1, 0.0),
    ]
    assert tuples(metrics.customer_metrics(silver)) == [
        (10, 2, 4, 2, 2.0, 0.5),
        (11, 1, 2, 0, 2.0, 0.0),
    ]
    assert metrics.hourly_metrics(silver).collect() == [
        (0, 1, 1, 0, 1, 0),
        (8, 2, 3, 0, 2, 0),
        (23, 1, 2, 2, 1, 1),
    ]


def test_quality_metrics_count_all_dropped_rows_and_null_values(bronze, silver):
    metrics_df = quality.quality_metrics(bronze, silver, "nightly", at(hours=1))
    assert set(tuples(metrics_df, "job_name", "quality_status", "created_at")) == {
        ("nightly", "FAILED", "2025-03-02 06:45:00")
    }
    assert tuples(quality.quality_score(metrics_df)) == [
        (15, 6, 9, 2, 2, 2, 6, 0.4, 0.4)
    ]


def test_non_empty_run_succeeds_without_null_order_ids(bronze, silver):
    with_order_ids = bronze.filter("order_id IS NOT NULL")
    assert (
        quality.reconcile_layers(with_order_ids, silver).first().quality_status
        == "SUCCESS"
    )


def test_missing_metrics_default_to_zero_and_score_is_capped(spark):
    rows = [("bronze_record_count", 2), ("silver_record_count", 3)]
    metrics_df = spark.createDataFrame(rows, "metric_name string, metric_value long")
    assert tuples(quality.quality_score(metrics_df)) == [
        (2, 3, 0, 0, 0, 0, 0, 1.5, 1.0)
    ]


def test_dashboard_metrics(silver):
    hourly = metrics.hourly_metrics(silver)
    customer = metrics.customer_metrics(silver)
    assert reports.executive_kpis(hourly, customer).first()[:] == pytest.approx(
        (4, 6, 2, 2, 149.94, 37.485, 1 / 3)
    )
    assert reports.hourly_volume(hourly).collect() == [(0, 1), (8, 3), (23, 2)]
    assert reports.product_velocity(hourly, days=2).first()[2:] == (0.125, 3)
    top_two = reports.top_products(metrics.product_metrics(silver), k=2, price=10)
    assert tuples(top_two, "sales_rank", "product_name", "estimated_revenue") == [
        (1, "Product 100", 40.0),
        (2, "Product 101", 10.0),
    ]


def test_deduplication_selects_first_record_even_if_invalid(spark):
    later = {"ingestion_timestamp": at(seconds=10)}
    bronze = make_df(
        spark,
        [
            *(make_event(1, order_dow=9), make_event(1, **later)),
            *(make_event(2, user_id=50), make_event(2, user_id=1, **later)),
            *(make_event(3, user_id=None), make_event(3, user_id=8)),
            *(
                make_event(4, days_since_prior_order=gap)
                for gap in (None, math.nan, 99.0)
            ),
        ],
    )
    silver = clean_silver(bronze)
    assert tuples(silver, "order_id", "user_id", "days_since_prior_order") == [
        (2, 50, None),
        (3, 8, None),
        (4, 10, 99),
    ]
    assert tuples(
        get_quarantined_events(bronze, silver).filter("order_id < 3"),
        "reason",
        "failed_fields",
    ) == [
        ("displaced", ""),
        ("duplicate", ""),
        ("invalid", "order_dow"),
    ]


def test_silver_ignores_duplicates_and_partitioning_and_reconciles_with_quarantine(
    spark, messy_dir
):
    bronze = load(spark, messy_dir, "bronze_orders")
    silver = clean_silver(bronze, at=START)
    assert_same_rows(
        clean_silver(bronze.union(bronze).repartition(5), at=START), silver
    )
    assert_same_rows(clean_silver(silver, at=START), silver)
    quarantined = get_quarantined_events(bronze, silver)
    assert_same_rows(
        silver.select(BRONZE.names).union(quarantined.select(BRONZE.names)), bronze
    )


def nullable_integers(bits):
    return st.none() | st.integers(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


EVENT_STRATEGY = st.fixed_dictionaries(
    {
        name: nullable_integers(64 if name.endswith("_id") else 32)
        for name in EVENT_FIELDS
    }
    | {
        "days_since_prior_order": st.none()
        | st.floats(allow_nan=False, allow_infinity=False)
    }
)


@settings(max_examples=8, deadline=None, database=None)
@given(rows=st.lists(EVENT_STRATEGY, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    encoded = messages.encode_events(make_df(spark, rows, EVENT))
    decoded = messages.decode_events(encoded, keep=["msg_key", "msg_value"]).collect()
    for row, (key, value, *fields) in zip(rows, decoded, strict=True):
        assert json.loads(value) == row == dict(zip(EVENT_FIELDS, fields))
        assert key == (
            None if row["order_id"] is None else str(row["order_id"]).encode()
        )


def test_invalid_value_nulls_one_field_and_malformed_payload_nulls_all(spark):
    overflow_payload = b'{"order_id": 3, "days_since_prior_order": 1e999}'
    records = [
        make_message(offset, payload)
        for offset, payload in enumerate([*BAD_PAYLOADS, overflow_payload])
    ]
    all_null = (None,) * 9
    order_id_only = (3, *(None,) * 8)
    assert (
        tuples(messages.decode_events(make_df(spark, records, MESSAGE)))
        == [all_null] * 16 + [order_id_only] * 3
    )


def test_number_over_1000_digits_nulls_only_its_own_field(spark):
    # Deliberately corrupted payloads. The last one is invalid JSON because of its leading zero.
    digits = b"7" * 1200
    fields = [
        b'"user_id": %b' % digits,
        b'"extra": [-1.%b]' % digits,
        b'"note": "\\u%b %b"' % (digits, digits),
    ]
    payloads = [
        b'{"order_id": 3, ' + field + b"}"
        for field in (*fields, b'"user_id": 0' + digits)
    ]
    decoded = messages.decode_events(
        make_df(spark, [make_message(*entry) for entry in enumerate(payloads)], MESSAGE)
    )
    assert tuples(decoded) == [(None,) * 9] + [(3, *(None,) * 8)] * 3


def test_repair_recovers_only_unambiguous_payloads(spark):
    valid_payload = make_message(0, make_event(reordered=1))["msg_value"]
    # Deliberately corrupted payloads. Only the first three are recoverable.
    payloads = [
        b"[" + valid_payload + b"]",
        valid_payload.replace(b'"user_id": 10', b'"USER_ID": "10"').replace(
            b"100", b"100.0"
        ),
        valid_payload.replace(b'"reordered": 1', b'"reordered": true'),
        b"[" + valid_payload + b"," + valid_payload + b"]",
        valid_payload.replace(b'"user_id": 10', b'"User_Id": 11, "USER_ID": 10'),
        valid_payload.replace(b'"order_number": 1', b'"order_number": true'),
        valid_payload.replace(b"100", b"100.5"),
        valid_payload[:-1],
    ]
    repaired = messages.repair_events(
        make_df(spark, [make_message(*entry) for entry in enumerate(payloads)], MESSAGE)
    )
    assert tuples(repaired) == [
        (0, offset, 1, 10, 100, 1, 0, 8, None, 1, 1) for offset in range(3)
    ]


def test_join_fans_out_duplicates_and_drops_unmatched_rows(spark):
    orders = [
        make_event(1, days_since_prior_order=gap) for gap in (math.nan, -math.inf)
    ] + [make_event(2), make_event(None)]
    lines = [make_event(1, 5), make_event(1, 5), make_event(3), make_event(None)]
    joined = events.build_events_from_exports(
        make_df(spark, lines, ORDER_LINE), make_df(spark, orders, ORDER)
    )
    assert (
        tuples(joined, "order_id", "product_id", "days_since_prior_order")
        == [(1, 5, None)] * 4
    )


@pytest.mark.parametrize("limit", [1, 37, 0, None])
def test_limit_returns_first_events(spark, like_a_cluster, messy_dir, limit):
    lines, orders = (
        load(spark, messy_dir, name) for name in ("source_order_lines", "source_orders")
    )
    expected = select(messy_dir, "SELECT * FROM limit_events")[: limit or None]
    assert_same_rows(
        events.build_events_from_exports(lines, orders, limit),
        spark.createDataFrame(expected, EVENT),
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_silver_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, small_dir, capsys
):
    plan = get_query_plan(load_silver(spark, small_dir), capsys)
    assert "GreaterThan(add_to_cart_order,0)" in plan
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, small_dir, capsys):
    decoded = messages.decode_events(load(spark, small_dir, "order_messages"))
    assert (
        get_query_plan(decoded.filter("order_id > 0 AND user_id > 0"), capsys).count(
            "from_json"
        )
        == 1
    )


def test_gold_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_query_plan(
        metrics.customer_metrics(load(spark, small_dir, "bronze_orders")), capsys
    )
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,reordered:int>" in plan
