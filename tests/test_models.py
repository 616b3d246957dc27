"""Test that each model beats its naive baseline on holdout data, avoids leakage and handles small datasets."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlake.dataset import load, load_silver
from cartlake.models import queries
from cartlake.models.anomalies import score_new_orders
from cartlake.models.churn import predict_churn
from cartlake.models.demand import forecast_demand
from cartlake.models.holdout import NEXT_ORDER
from cartlake.models.next_order import predict_order_gaps, predict_reorders
from cartlake.models.recommendations import select_top_candidates, recommend_products
from cartlake.models.segments import customer_segments
from cartlake.schema import PRODUCT
from cartlake.workspace import materialize
from tests.builders import at, make_cart, make_event, make_df, tuples
from tests.compare import assert_same_rows, select

ORDERS = """(
    SELECT user_id, order_id, list(DISTINCT product_id) AS products,
        min(days_since_prior_order) FILTER (days_since_prior_order BETWEEN 0 AND 30) AS gap,
        row_number() OVER (PARTITION BY user_id ORDER BY max(order_number) DESC, order_id DESC) = 1 AS is_last
    FROM silver_events GROUP BY user_id, order_id
)"""


class CustomerHistories:
    """Each customer's prior orders and last order, stored in plain Python collections."""

    def __init__(self, folder):
        self.earlier = defaultdict(list)
        self.earlier_gaps = []
        self.last = {}
        self.last_gap = {}
        self.last_ids = []
        for user, order, products, gap, is_last in select(
            folder, f"SELECT * FROM {ORDERS}"
        ):
            if is_last:
                self.last[user], self.last_gap[user] = set(products), gap
                self.last_ids.append(f"{user} {order}")
            else:
                self.earlier[user].append(products)
                self.earlier_gaps += [] if gap is None else [gap]
        self.times = {
            user: Counter(sum(orders, [])) for user, orders in self.earlier.items()
        }

    def is_last(self):
        return F.concat_ws(" ", "user_id", "order_id").isin(self.last_ids)

    def with_other_last_orders(self, silver):
        is_last = self.is_last()
        overrides = {
            "product_id": F.col("product_id") % 7,
            "days_since_prior_order": F.col("days_since_prior_order") * 0,
        }
        overrides |= {
            "ingestion_timestamp": F.lit(at(days=900)),
            "order_dow": F.lit(3),
            "reordered": F.lit(0),
        }
        return silver.withColumns(
            {
                name: F.when(is_last, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )


@pytest.fixture(scope="module")
def silver(spark, medium_dir):
    return materialize(load_silver(spark, medium_dir))


@pytest.fixture(scope="module")
def histories(medium_dir):
    return CustomerHistories(medium_dir)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_reorder_model_beats_purchase_rate_baseline(silver, histories):
    rows = tuples(predict_reorders(silver))
    assert [row[:4] for row in rows] == sorted(
        (user, product, count, int(product in histories.last[user]))
        for user, counts in histories.times.items()
        for product, count in counts.items()
    )
    labels, probability = np.array(rows)[:, 3:].T
    baseline = np.array(
        [count / len(histories.earlier[user]) for user, _, count, _, _ in rows]
    )
    assert 0 <= probability.min() and probability.max() <= 1
    assert area_under_curve(probability, labels) > area_under_curve(baseline, labels)
    assert np.mean((probability - labels) ** 2) < np.mean((baseline - labels) ** 2)

    perturbed = np.array(
        tuples(predict_reorders(histories.with_other_last_orders(silver)))
    )
    np.testing.assert_allclose(perturbed[:, 4], probability, atol=1e-9)


def test_gap_model_beats_global_median_baseline(silver, histories):
    rows = tuples(predict_order_gaps(silver))
    assert [row[:3] for row in rows] == sorted(
        (user, len(orders), histories.last_gap[user])
        for user, orders in histories.earlier.items()
        if len(orders) >= 2 and histories.last_gap[user] is not None
    )
    actual, predicted = np.array(rows)[:, 2:].T
    assert 0 <= predicted.min() and predicted.max() <= 30
    assert (
        np.abs(predicted - actual).mean()
        < 0.8 * np.abs(np.median(histories.earlier_gaps) - actual).mean()
    )

    perturbed = dict(
        tuples(
            predict_order_gaps(histories.with_other_last_orders(silver)),
            "user_id",
            "predicted_days",
        )
    )
    np.testing.assert_allclose(
        [perturbed[row[0]] for row in rows], predicted, atol=1e-9
    )


def check_recommendations(rows, histories):
    """Assert that each customer with prior orders gets a full, ranked list of products only others have bought."""
    catalog = set().union(*histories.times.values())
    recommendations = defaultdict(list)
    for user, *entry in rows:
        recommendations[user].append(entry)
    assert recommendations.keys() <= histories.times.keys()
    for user, purchased in histories.times.items():
        eligible = catalog - purchased.keys()
        assert [rank for rank, _, _ in recommendations[user]] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len(
            {product for _, product, _ in recommendations[user]} & eligible
        ) == len(recommendations[user])
        scores = [score for _, _, score in recommendations[user]]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline(silver, histories):
    rows = tuples(recommend_products(silver))
    check_recommendations(rows, histories)
    order_counts = sum(histories.times.values(), Counter())
    best_sellers = sorted(
        order_counts, key=lambda product: (-order_counts[product], product)
    )
    baseline_hits = sum(
        product in histories.last[user]
        for user, purchased in histories.times.items()
        for product in islice(
            (product for product in best_sellers if product not in purchased), 10
        )
    )
    assert (
        sum(product in histories.last[user] for user, _, product, _ in rows)
        > 1.2 * baseline_hits
    )
    assert tuples(recommend_products(histories.with_other_last_orders(silver))) == rows


def test_next_order_predictions_match_holdout_predictions(silver, histories):
    prior_orders = materialize(silver.where(~histories.is_last()))
    assert_same_rows(
        recommend_products(prior_orders, NEXT_ORDER), recommend_products(silver)
    )
    for predict, key_len in ((predict_reorders, 2), (predict_order_gaps, 1)):
        predictions = {
            row[:key_len]: row[-2:] for row in tuples(predict(prior_orders, NEXT_ORDER))
        }
        assert all(
            predictions[row[:key_len]] == (None, pytest.approx(row[-1]))
            for row in tuples(predict(silver))
        )


def test_recommends_co_purchased_product_ten_cart_positions_away(spark):
    carts = {user: [1, *range(100 * user, 100 * user + 9), 2] for user in range(1, 7)}
    # Eleven other products have more buyers, so popularity alone would leave product 2 out of the top ten.
    carts |= {user: [10 + user % 11] for user in range(7, 95)} | {99: [1]}
    silver = make_df(
        spark,
        [
            line
            for user, products in carts.items()
            for line in make_cart(user, products, user_id=user)
        ],
    )
    assert (
        recommend_products(silver, NEXT_ORDER)
        .where("user_id = 99 AND list_rank = 1")
        .first()
        .product_id
        == 2
    )


@pytest.mark.parametrize("rows_per_block", [50, 10_000])
def test_blockwise_scoring_matches_brute_force(spark, rows_per_block):
    # Multiples of 0.25 sum exactly as floats and produce many ties. Customer 0 has already bought every product.
    rng = np.random.default_rng(3)
    catalog = range(2**60, 2**60 + 20)
    pairs = [
        (user, product)
        for user in range(15)
        for product in catalog
        if not user or rng.random() < 0.4
    ]
    weights = {pair: int(rng.integers(1, 4)) / 4 for pair in pairs}
    affinities = {
        (a, b): 0.25 for a in catalog for b in catalog if a != b and rng.random() < 0.3
    }
    base_scores = {product: product % 2 / 4 for product in catalog}

    expected = []
    for user in sorted({user for user, _ in weights}):
        scores = {
            candidate: base_scores[candidate]
            + sum(
                weights.get((user, item), 0) * affinities.get((item, candidate), 0)
                for item in catalog
            )
            for candidate in catalog
            if (user, candidate) not in weights
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :4
        ]
        expected += [
            (user, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]

    tables = (
        spark.createDataFrame(
            [(*pair, weight) for pair, weight in weights.items()],
            ["user_id", "product_id", "habit"],
        ),
        spark.createDataFrame(
            [(*pair, affinity) for pair, affinity in affinities.items()],
            ["product_id", "candidate", "tie"],
        ),
        spark.createDataFrame(list(base_scores.items()), ["candidate", "appeal"]),
    )
    assert (
        sorted(
            tuples(
                select_top_candidates(*tables, size=4, rows_per_block=rows_per_block)
            )
        )
        == expected
    )


def test_gap_model_fits_with_only_thirty_customers(spark):
    # Gaps grow in proportion to their size, so neither a per-customer mean nor a constant offset can predict them.
    gaps = [
        (user, number, user / 6 * number)
        for user in range(30)
        for number in range(1, 6)
    ]
    rows = [
        make_event(
            user * 10 + n, user_id=user, order_number=n, days_since_prior_order=gap
        )
        for user, n, gap in gaps
    ]
    errors = [
        abs(predicted - actual)
        for *_, actual, predicted in tuples(predict_order_gaps(make_df(spark, rows)))
    ]
    assert len(errors) == 30 and np.mean(errors) < 0.5


def test_churn_model_beats_recency_baseline(silver, medium_dir):
    expected = """
        SELECT user_id, count(DISTINCT order_id) FILTER (ingestion_date < start),
            start - max(ingestion_date) FILTER (ingestion_date < start), (max(ingestion_date) < start)::INT, start
        FROM (SELECT *, max(ingestion_date) OVER () - 27 AS start FROM silver_events)
        GROUP BY user_id, start HAVING min(ingestion_date) < start ORDER BY user_id
    """
    rows, expected = tuples(predict_churn(silver)), select(medium_dir, expected)
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    days_inactive, churned, probability = np.array(rows)[:, 2:].T
    assert area_under_curve(probability, churned) > area_under_curve(
        days_inactive, churned
    )
    assert np.mean((probability - churned) ** 2) < 0.6 * churned.var()

    # Check for leakage by replacing the holdout period with one synthetic row on its last day.
    holdout_start = datetime.combine(expected[0][4], time(), UTC)
    last_day = silver.limit(1).withColumn(
        "ingestion_timestamp", F.lit(holdout_start + timedelta(days=27))
    )
    perturbed = predict_churn(
        silver.where(F.col("ingestion_timestamp") < holdout_start).union(last_day)
    )
    np.testing.assert_allclose(
        [row[-1] for row in tuples(perturbed)], probability, atol=1e-9
    )


def test_recommendations_when_customers_bought_most_of_catalog(
    spark, like_a_cluster, messy_dir
):
    check_recommendations(
        tuples(queries.product_recommendations(spark, messy_dir)),
        CustomerHistories(messy_dir),
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, silver, medium_dir):
    products = load(spark, medium_dir, "products")
    daily_demand_sql = """
        SELECT coalesce(department_id, -1), ingestion_date, count(*)
        FROM silver_events LEFT JOIN products USING (product_id) GROUP BY ALL
    """
    demand = Counter(
        {
            (department, day.toordinal()): n
            for department, day, n in select(medium_dir, daily_demand_sql)
        }
    )
    start = max(day for _, day in demand) - 13
    rows = tuples(forecast_demand(silver, products))
    assert [
        (department, day.toordinal(), actual, naive)
        for department, day, actual, naive, _ in rows
    ] == [
        (
            department,
            start + offset,
            demand[department, start + offset],
            demand[department, start - 7 + offset % 7],
        )
        for department in sorted(
            {department for department, day in demand if day < start}
        )
        for offset in range(14)
    ]
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert (
        forecast.min() >= 0
        and np.abs(forecast - actual).sum() < 0.9 * np.abs(naive - actual).sum()
    )

    perturbed_silver = silver.union(
        silver.where(F.to_date("ingestion_timestamp") > rows[1][1])
    )
    np.testing.assert_allclose(
        [row[-1] for row in tuples(forecast_demand(perturbed_silver, products))],
        forecast,
    )


def test_forecasts_stable_weekly_seasonality_exactly(spark):
    sales = [
        make_event(day, n, ingestion_timestamp=at(days=day))
        for day in range(3, 50)
        for n in range(day % 7 + 1)
    ]
    rows = forecast_demand(make_df(spark, sales), make_df(spark, [], PRODUCT)).collect()
    assert len(rows) == 14 and all(
        row.forecast_products == pytest.approx(row.actual_products) for row in rows
    )
    future_rows = tuples(
        forecast_demand(
            make_df(spark, sales),
            make_df(spark, [], PRODUCT),
            horizon=2,
            backtest=False,
        )
    )
    assert future_rows == [
        (-1, at(days=day).date(), None, day % 7 + 1, pytest.approx(day % 7 + 1))
        for day in (50, 51)
    ]


def test_segments_converge_with_lower_inertia_than_quartile_splits(silver):
    _, order_counts, cart_sizes, reorder_rates, labels = np.array(
        tuples(customer_segments(silver))
    ).T
    points = np.column_stack([np.log(order_counts), np.log(cart_sizes), reorder_rates])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    clusters = [points[labels == label] for label in range(4)]
    distances = np.column_stack(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    for feature in points.T:
        assert compute_inertia(clusters) < compute_inertia(
            np.array_split(points[feature.argsort(kind="stable")], 4)
        )


@pytest.mark.parametrize(
    "sizes", [[3], [2] * 9, [1, 1, 2], [1] * 30 + [2, 3, 9], [1, 2, 3, 4]]
)
def test_segments_with_few_distinct_feature_vectors(spark, sizes):
    silver = make_df(
        spark,
        [
            line
            for user, size in enumerate(sizes)
            for line in make_cart(user, range(size), user_id=user)
        ],
    )
    pairs = set(tuples(customer_segments(silver), "segment", "avg_cart_size"))
    assert sorted(segment for segment, _ in pairs) == list(range(len(set(sizes))))


def test_models_fall_back_to_customer_history_with_insufficient_training_data(spark):
    orders = [
        make_cart(n, [1, n + 1], order_number=n, days_since_prior_order=7.0)
        for n in (1, 2, 3)
    ]
    silver = make_df(spark, sum(orders, make_cart(9, [5], user_id=99)))
    (_, always_bought_prob), (_, bought_once_prob), _ = tuples(
        predict_reorders(silver), "product_id", "probability"
    )
    assert 0 < bought_once_prob < 0.5 < always_bought_prob < 1
    assert tuples(predict_order_gaps(silver)) == [(10, 2, 7.0, 7.0)]
    assert tuples(recommend_products(silver)) == []


def test_models_handle_constant_features_and_deterministic_labels(spark):
    orders = [
        make_cart(
            user * 10 + n,
            [1, n + 1],
            user_id=user,
            order_number=n,
            days_since_prior_order=user % 2 + 6.0,
        )
        for user in range(60)
        for n in range(1, 6)
    ]
    silver = make_df(spark, sum(orders, []))
    assert all(
        abs(probability - label) < 0.1
        for *_, label, probability in tuples(predict_reorders(silver))
    )
    assert all(
        abs(predicted - actual) < 0.1
        for *_, actual, predicted in tuples(predict_order_gaps(silver))
    )


def test_flags_anomalous_orders_with_correct_reason(spark):
    def make_order(order, user, **overrides):
        return make_cart(
            order,
            overrides.pop("products", range(user * 10, user * 10 + 6)),
            user_id=user,
            **overrides,
        )

    history = [
        line
        for user in range(1, 6)
        for n in range(30)
        for line in make_order(user * 100 + n, user)
    ]
    incoming = [
        *make_order(1, 1),
        *make_order(2, 1, products=[10]),
        *make_order(3, 1, order_dow=4, order_hour_of_day=3),
        *make_order(4, 1, products=range(900, 906)),
        *make_order(5, 99),
        *make_order(100, 1),
    ]
    scores = {
        row.order_id: row
        for row in score_new_orders(
            make_df(spark, history), make_df(spark, incoming)
        ).collect()
    }
    assert [scores[order].is_anomaly for order in (1, 2, 3, 4)] == [
        False,
        True,
        True,
        True,
    ]
    assert [scores[order].main_reason for order in (2, 3, 4)] == [
        "size",
        "timing",
        "product_mix",
    ]
    assert scores[5].earlier_orders == 0 and 100 not in scores


def test_anomaly_scores_detect_orders_swapped_between_customers(silver, histories):
    is_last = histories.is_last()
    frequent_users = sorted(
        user for user, orders in histories.earlier.items() if len(orders) >= 5
    )
    next_user_map = F.map_from_arrays(
        F.lit(frequent_users), F.lit(frequent_users[1:] + frequent_users[:1])
    )
    original = silver.where(is_last & F.col("user_id").isin(frequent_users))
    swapped = original.withColumns(
        {
            "order_id": -F.col("order_id"),
            "user_id": next_user_map[F.col("user_id").cast("int")],
        }
    )
    scored = score_new_orders(silver.where(~is_last), original.union(swapped))
    orders, scores, flags = np.array(
        tuples(scored, "order_id", "anomaly_score", "is_anomaly")
    ).T
    assert area_under_curve(scores, (orders < 0).astype(int)) > 0.85
    assert flags[orders > 0].mean() < 0.03


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.reorder_prediction,
        queries.next_order_gap_prediction,
        queries.customer_churn_prediction,
        queries.demand_forecast,
        queries.order_anomaly_scores,
    ],
)
def test_messy_tables_give_finite_results(spark, like_a_cluster, messy_dir, query):
    values = [value for row in query(spark, messy_dir).collect() for value in row]
    assert values and None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
