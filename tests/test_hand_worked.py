"""Tests for reports, audits and mining rules against hand-calculated results, focusing on boundary cases."""

import pytest

from cartlake.analytics.customers import compute_rfm_scores
from cartlake.analytics.products import assign_abc_classes
from cartlake.mining.families import find_product_families
from cartlake.mining.itemsets import generate_association_rules, mine_frequent_itemsets
from cartlake.mining.pairs import Baskets
from cartlake.registry import discover_queries
from tests.builders import (
    at,
    make_cart,
    make_event,
    make_df,
    make_message,
    tuples,
    write_dataset,
)

SECOND_ORDER = {
    "order_number": 2,
    "order_hour_of_day": 9,
    "days_since_prior_order": 7.5,
    "ingestion_timestamp": at(days=7),
}
INPUT_TABLES = {
    "bronze_orders": [
        *make_cart(1, [100, 101], user_id=1),
        make_event(
            1,
            100,
            user_id=1,
            order_dow=None,
            reordered=1,
            ingestion_timestamp=at(days=1),
        ),
        make_event(2, 100, 1, user_id=1, reordered=1, **SECOND_ORDER),
        make_event(2, 102, 2, user_id=1, **SECOND_ORDER),
        make_event(2, 100, 3, user_id=1, reordered=1, **SECOND_ORDER),
        make_event(
            3,
            100,
            user_id=1,
            order_number=4,
            days_since_prior_order=30.5,
            ingestion_timestamp=at(days=21),
        ),
        make_event(
            4,
            101,
            2,
            user_id=2,
            order_dow=1,
            days_since_prior_order=30.0,
            ingestion_timestamp=at(days=8),
        ),
    ],
    "products": [
        {"product_id": 100, "product_name": "Tea", "aisle_id": 1, "department_id": 1},
        {"product_id": 101, "aisle_id": 9, "department_id": 1},
        {"product_id": 103, "aisle_id": 1, "department_id": 1},
        {"product_id": 104},
    ],
    "aisles": [{"aisle_id": 1}],
    "departments": [{"department_id": 1}],
    "source_orders": [
        {"order_id": order_id, "sales_channel": channel}
        for order_id, channel in [
            (1, " Web"),
            (1, "web"),
            (2, "web"),
            (2, "app"),
            (3, "APP"),
            (5, "app"),
        ]
    ],
    "source_order_lines": [
        {"order_id": order_id} for order_id in (1, 1, 1, 3, 4, None)
    ],
    "order_messages": [
        make_message(5, make_event(1), at(seconds=9)),
        make_message(6, make_event(1), at(seconds=9)) | {"msg_key": b"01"},
        make_message(9, make_event(2), at(seconds=8)),
        make_message(0, make_event(2), partition=1) | {"msg_key": b""},
        make_message(1, make_event(3), partition=1),
    ],
}

# Maps each query name to the columns to compare and the full list of expected rows.
EXPECTED = {
    "order_baskets": (
        "order_id product_ids cart_size total_reorders",
        [
            (1, [100, 101], 2, 0),
            (2, [100, 102, 100], 3, 2),
            (3, [100], 1, 0),
            (4, [101], 1, 0),
        ],
    ),
    "weekday_hour_metrics": (
        "order_dow order_hour_of_day total_orders unique_users total_products",
        [(-1, -1, 4, 2, 7), (-1, 8, 3, 2, 4), (-1, 9, 1, 1, 3), (0, -1, 3, 1, 6)]
        + [(0, 8, 2, 1, 3), (0, 9, 1, 1, 3), (1, -1, 1, 1, 1), (1, 8, 1, 1, 1)],
    ),
    "reorder_by_cart_position": (
        "*",
        [(1, 3, 3, 1, 0.3333, 3 / 7), (2, 3, 3, 0, 0, 6 / 7), (3, 1, 1, 1, 1, 1)],
    ),
    "reorder_by_order_gap": (
        "*",
        [
            (-2, 1, 1, 1, 1, 0),
            (-1, 1, 1, 2, 2, 0),
            (7, 1, 1, 3, 3, 0.6667),
            (30, 1, 1, 1, 1, 0),
        ],
    ),
    "sales_channel_metrics": (
        "sales_channel total_orders total_products",
        [("app", 1, 1), ("unknown", 2, 4), ("web", 1, 2)],
    ),
    "department_aisle_rollup": (
        "department_id aisle_id total_orders total_products",
        [
            (None, None, 4, 7),
            (-1, None, 1, 1),
            (-1, -1, 1, 1),
            (1, None, 4, 6),
            (1, 1, 3, 4),
            (1, 9, 2, 2),
        ],
    ),
    "top_products_per_aisle": (
        "*",
        [(-1, 1, 102, None, 1, 1), (1, 1, 100, "Tea", 4, 1), (9, 1, 101, None, 2, 1)],
    ),
    "product_repurchase_interval": ("*", [(100, 1, 2, 10.5, 10.5)]),
    "customer_product_history": (
        "*",
        [(1, 100, 3, 1, 4, 1.5, 1, 0, 1), (1, 101, 1, 1, 1, 2, 1 / 3, 3, 2)]
        + [(1, 102, 1, 2, 2, 2, 1 / 3, 2, 3), (2, 101, 1, 1, 1, 2, 1, 0, 1)],
    ),
    "customer_order_timeline": (
        "*",
        [(1, 1, 1, None, 0, 2, None, None), (1, 2, 2, 7.5, 7.5, 2, 1, 1)]
        + [(1, 3, 3, None, 7.5, 1, 1, 1), (2, 4, 1, 30, 0, 1, None, None)],
    ),
    "cart_reorder_density": ("*", [(1, 0, 1, 1), (2, 6, 1, 6)]),
    "weekly_kpi_growth": (
        "total_products orders_growth customers_growth revenue_growth order_value_growth",
        [(1, None, None, None, None), (2, None, None, None, None), (4, 1, 1, 1, 0)],
    ),
    "weekly_cohort_retention": (
        "weeks_since total_products retention",
        [(0, 1, 1), (0, 2, 1), (1, 3, 1), (3, 1, 1)],
    ),
    "order_integrity_audit": ("*", [(4, 1, 1, 1, 1, 1, 0)]),
    "reorder_flag_audit": ("*", [(3, 100, 1, 1, 4, 0, 1, 1)]),
    "catalog_gaps": (
        "product_id issue total_product_events",
        [
            (101, "unknown_aisle", 2),
            (102, "not_in_catalog", 1),
            (103, "never_sold", 0),
            (104, "unknown_department", 0),
        ],
    ),
    "duplicate_conflicts": (
        "order_id copies versions valid_copies differing_fields",
        [(1, 2, 2, 1, "order_dow,reordered")],
    ),
    "source_join_losses": (
        "*",
        [
            (None, "null_order_id", 0, 1, 0),
            (1, "repeated_order", 2, 3, 6),
            (2, "order_without_lines", 2, 0, 0),
        ]
        + [(4, "lines_without_order", 0, 1, 0), (5, "order_without_lines", 1, 0, 0)],
    ),
    "topic_offset_audit": (
        "msg_partition message_share missing_offsets offset_gaps backward_timestamps",
        [(0, 0.6, 2, 1, 1), (1, 0.4, 0, 0, 0)],
    ),
    "topic_key_audit": ("*", [(1, 2, 1, 0, 1), (2, 2, 2, 1, 0)]),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("shop"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        tuples(discover_queries()[name](spark, shop), *columns.split()) == expected_rows
    )


def make_sales_df(spark, carts: list[list[int]]):
    """Build a sales DataFrame with one order per cart, each placed by a different customer."""
    return make_df(
        spark,
        [
            event
            for order_id, product_ids in enumerate(carts)
            for event in make_cart(order_id, product_ids, user_id=order_id)
        ],
    )


def test_abc_class_boundaries_at_80_and_95_percent(spark):
    classes_df = assign_abc_classes(
        make_sales_df(spark, [[1] * 79 + [2] * 79 + [3] * 2 + [*range(4, 24)] * 2])
    )
    assert [
        abc_class for _, abc_class in tuples(classes_df, "sales_rank", "abc_class")
    ] == [*"AAA", *"B" * 15, *"C" * 5]


def test_tied_customers_get_equal_rfm_scores(spark):
    scores_df = compute_rfm_scores(
        make_sales_df(spark, [[1] * size for size in (1, 2, 2, 2, 3)])
    )
    assert tuples(scores_df, "recency_score", "frequency_score", "monetary_score") == [
        (1, 1, n) for n in (1, 2, 2, 2, 5)
    ]


def test_association_rule_confidence_threshold_is_inclusive(spark):
    baskets = Baskets(
        make_sales_df(spark, [[1, 2]] * 10 + [[1]] * 30 + [[2]] * 31 + [[3, 4]] * 9)
    )
    assert tuples(
        generate_association_rules(mine_frequent_itemsets(baskets), baskets.count)
    ) == [([1], 2, 10, 0.25, 20 / 41)]


def test_product_family_link_thresholds_are_inclusive(spark):
    families_df = find_product_families(
        make_sales_df(
            spark, [[1, 2]] * 3 + [[1]] * 57 + [[3, 4]] * 3 + [[3]] * 58 + [[5, 6]] * 2
        )
    )
    assert tuples(families_df, "product_id", "family_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]
