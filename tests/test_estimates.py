"""Tests that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cartlake.analytics import queries as analytics
from cartlake.analytics.trends import DailyCustomerSketches
from cartlake.streaming import queries as streaming
from tests.builders import at, make_event, make_df, tuples
from tests.compare import select


@pytest.fixture(params=["medium_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(actual_df, expected_rows, approx_prefix):
    """Assert that columns starting with `approx_prefix` are within 5% or within 2, and all others match exactly."""
    for actual_row, expected_row in zip(
        tuples(actual_df), sorted(expected_rows), strict=True
    ):
        for column, actual, expected in zip(
            actual_df.columns, actual_row, expected_row, strict=True
        ):
            assert actual == (
                pytest.approx(expected, rel=0.05, abs=2)
                if column.startswith(approx_prefix)
                else expected
            )


def test_approx_product_metrics_within_tolerance(spark, folder):
    exact_rows = select(folder, "SELECT * FROM product_metrics")
    assert_close(analytics.approx_product_metrics(spark, folder), exact_rows, "approx")


def test_approx_rolling_customers_within_tolerance(spark, folder):
    exact_sql = """
        SELECT today, products,
            count(DISTINCT user_id) FILTER (today - ingestion_date < 1),
            count(DISTINCT user_id) FILTER (today - ingestion_date < 7),
            count(DISTINCT user_id)
        FROM (SELECT ingestion_date AS today, count(*) AS products FROM silver_events GROUP BY today)
        JOIN silver_events ON ingestion_date BETWEEN today - 27 AND today
        GROUP BY today, products
    """
    assert_close(
        analytics.approx_rolling_customers(spark, folder),
        select(folder, exact_sql),
        "customers",
    )


def test_sketch_update_overwrites_only_affected_days(spark, tmp_path):
    sketches = DailyCustomerSketches(spark, str(tmp_path))
    for day, user_ids in ((0, [1, 2]), (2, [9]), (2, [2, 3])):
        sketches.update(
            make_df(
                spark,
                [
                    make_event(user_id=user_id, ingestion_timestamp=at(days=day))
                    for user_id in user_ids
                ],
            )
        )
    assert [row[1:] for row in tuples(sketches.rolling_customers(periods=(2, 3)))] == [
        (2, 2, 2),
        (2, 2, 3),
    ]


def test_approx_daily_reach_within_tolerance(spark, folder):
    exact_sql = """
        SELECT sent_utc::DATE, count(*), count(DISTINCT order_id), count(DISTINCT user_id), count(DISTINCT product_id)
        FROM message_events WHERE failed_fields = '' GROUP BY ALL
    """
    assert_close(
        streaming.stream_approx_daily_reach(spark, folder),
        select(folder, exact_sql),
        "approx",
    )


def test_approx_cart_size_quantiles_within_tolerance(spark, folder):
    exact_sql = """
        SELECT coalesce(first_hour, -1), list(size ORDER BY size)
        FROM (SELECT min(order_hour_of_day) AS first_hour, count(*) AS size FROM silver_events GROUP BY order_id)
        GROUP BY ROLLUP (first_hour)
    """
    approx_rows = tuples(analytics.approx_cart_size_quantiles(spark, folder))
    exact_rows = sorted(select(folder, exact_sql))
    for (hour, order_count, *quantiles, max_size), (exact_hour, sizes) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (hour, order_count, max_size) == (exact_hour, len(sizes), sizes[-1])
        for size, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert size in sizes
            assert (
                bisect_left(sizes, size) / order_count - 0.005
                <= probability
                <= bisect_right(sizes, size) / order_count + 0.005
            )


def test_heavy_hitters_within_tolerance(spark, folder):
    exact_counts = dict(
        select(
            folder,
            "SELECT product_id, count(*) FROM message_events WHERE failed_fields = '' GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = tuples(streaming.stream_heavy_hitters(spark, folder))
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for product_id, approx_count, total_events in heavy_hitters:
        assert total_events == total and exact_counts[product_id] >= 0.004 * total
        assert abs(approx_count - exact_counts[product_id]) <= 0.001 * total
