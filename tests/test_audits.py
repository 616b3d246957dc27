"""Tests for heuristic audits, using inputs with known expected results."""

import pytest

from cartlake.audits.bronze import detect_ingest_outages
from cartlake.audits.drift import compute_value_drift
from cartlake.audits.exports import audit_inbox
from cartlake.audits.topic import detect_schema_drift
from cartlake.dataset import load
from cartlake.schema import MESSAGE
from tests.builders import at, make_event, make_df, make_message, tuples


@pytest.mark.parametrize(
    ("minutes_apart", "strays"), [(5, []), (5, [at(days=-1800)]), (60, [])]
)
def test_outage_detection_flags_daytime_gap_but_not_overnight_gaps(
    spark, minutes_apart, strays
):
    outage_start = at(days=9, hours=10)
    outage_end = at(days=9, hours=14)
    scheduled_times = [
        at(days=day, hours=8, minutes=minute)
        for day in range(21)
        for minute in range(0, 600, minutes_apart)
    ]
    ingestion_times = [
        outage_end if outage_start < ts < outage_end else ts for ts in scheduled_times
    ] + strays
    bronze_df = make_df(
        spark,
        [
            make_event(order_id, ingestion_timestamp=ts)
            for order_id, ts in enumerate(ingestion_times)
        ],
    )
    gaps = [
        gap
        for gap in detect_ingest_outages(bronze_df).collect()
        if gap.silent_from.year == outage_start.year
    ]
    (outage,) = [gap for gap in gaps if gap.is_outage]
    assert (outage.silent_from.timestamp(), outage.resumed_at.timestamp()) == (
        outage_start.timestamp(),
        outage_end.timestamp(),
    )
    assert outage.backlog_rows == 240 // minutes_apart and len(gaps) > 20


def test_schema_drift_classifies_double_overflow_as_number(spark):
    messages_df = make_df(
        spark,
        [make_message(0, b'{"gap": 1e999, "note": "1e999", "tags": [1e999]}')],
        MESSAGE,
    )
    field_types = tuples(detect_schema_drift(messages_df), "member_name", "json_type")
    assert field_types == [("gap", "number"), ("note", "string"), ("tags", "array")]


def test_weekly_value_drift_matches_hand_calculated_values(spark):
    baseline_df = make_df(
        spark,
        [make_event(product_id=product_id) for product_id in (1, 1, 1, 2, 3, 3)]
        + [make_event(order_dow=9)],
    )
    week_events = [
        make_event(product_id=product_id) for product_id in (1, 2, 2, 2, 9, 9)
    ] + [make_event(user_id=None)]
    messages_df = make_df(
        spark,
        [
            make_message(offset, row, at(days=6, hours=23))
            for offset, row in enumerate(week_events)
        ],
        MESSAGE,
    )
    drift_by_field = {
        field: metrics
        for _, field, *metrics in compute_value_drift(
            baseline_df, messages_df
        ).collect()
    }
    # The shares of products 2 and 9 each rise by 1/3; the lower product ID breaks the tie.
    assert drift_by_field["product_id"] == [
        6,
        2,
        pytest.approx(2 / 3),
        2,
    ] and drift_by_field["order_hour_of_day"] == [6, 0, 0, 8]
    assert compute_value_drift(baseline_df.limit(0), messages_df).collect() == []


def test_inbox_audit_reports_status_per_file(spark, messy_dir):
    audit_by_path = {
        path: tuple(values)
        for path, *values in tuples(audit_inbox(load(spark, messy_dir, "inbox_files")))
    }
    assert audit_by_path["order_lines/a.csv"] == (
        "loaded",
        3,
        "add_to_cart_order",
        "",
        None,
    )
    assert audit_by_path["orders/sent.csv"][::4] == ("resent", "orders/sent-again.csv")
    assert audit_by_path["orders/c.csv"][3] == "ORDER_DOW"
    assert (
        audit_by_path["orders/empty.csv"][0]
        == audit_by_path["orders/header.csv"][0]
        == "empty"
    )
    assert audit_by_path["orders/d.CSV"] == ("ignored", None, None, None, None)
