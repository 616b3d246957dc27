"""Compare the mining jobs with brute-force results, focusing on the optimizations for large groups."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from cartlake.dataset import load_silver
from cartlake.mining.centrality import build_cart_graph, compute_product_centrality
from cartlake.mining.families import find_product_families
from cartlake.mining.itemsets import mine_frequent_itemsets
from cartlake.mining.pairs import (
    Baskets,
    find_frequent_pairs,
    find_pairs_by_customer_support,
)
from cartlake.mining.similarity import band_count, find_similar_customers
from cartlake.operators.graph import connected_components
from tests.builders import make_cart, make_event, make_df, tuples


def make_baskets(spark, carts):
    return Baskets(
        make_df(
            spark,
            [
                line
                for order, products in enumerate(carts)
                for line in make_cart(order, products)
            ],
        )
    )


@pytest.mark.parametrize(
    ("large_carts", "min_orders"), [(0, 2), (2, 3), (7, 3), (3, 1)]
)
def test_pair_counts_are_exact_with_large_baskets_and_tiling(
    spark, large_carts, min_orders
):
    rng = Random(large_carts)
    carts = [rng.sample(range(40), size) for size in [4] * 80 + [30] * large_carts]
    baskets = make_baskets(spark, carts)
    pairs = find_frequent_pairs(
        baskets, baskets.product_counts(), min_orders, tile_size=5
    )
    counts = Counter(
        pair for products in carts for pair in combinations(sorted(products), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_orders
    )
    assert tuples(pairs, "product_a", "product_b", "pair_orders") == expected


@pytest.mark.parametrize(("heavy_users", "max_ratio"), [(0, None), (2, 2), (5, None)])
def test_pairs_by_customer_support_are_exact_with_heavy_users(
    spark, heavy_users, max_ratio
):
    rng = Random(heavy_users)
    carts = [(rng.randrange(9), rng.sample(range(25), 4)) for _ in range(90)]
    carts += [
        (user, rng.sample(range(30), 20))
        for user in range(heavy_users)
        for _ in range(user + 1)
    ]
    lines = [
        line
        for order, (user, products) in enumerate(carts)
        for line in make_cart(order, products, user_id=user)
    ]
    pairs = find_pairs_by_customer_support(
        Baskets(make_df(spark, lines), ["user_id", "order_id"]),
        3,
        max_ratio,
        tile_size=5,
    )

    order_counts = Counter(line["product_id"] for line in lines)
    buyers = defaultdict(list)
    for user, products in carts:
        for a, b in combinations(sorted(products), 2):
            if not max_ratio or max(
                order_counts[a], order_counts[b]
            ) <= max_ratio * min(order_counts[a], order_counts[b]):
                buyers[a, b, order_counts[a], order_counts[b]].append(user)
    expected = [
        (*pair, len(users), len(set(users)))
        for pair, users in buyers.items()
        if len(set(users)) >= 3
    ]
    assert tuples(pairs) == sorted(expected) != []


def test_large_carts_from_single_customer_do_not_link_products(spark):
    large_cart_lines = [
        line
        for order in range(3)
        for line in make_cart(order, range(20_000), user_id=7)
    ]
    single_item_lines = [
        make_event(10 + product, product, user_id=user)
        for product in range(20_000)
        for user in (1, 2)
    ]
    co_purchase_lines = [
        line for user in (1, 2) for line in make_cart(-1, [5, 6], user_id=user)
    ]
    families = find_product_families(
        make_df(spark, large_cart_lines + single_item_lines + co_purchase_lines)
    )
    assert tuples(families.filter("family_size > 1")) == [(5, 5, 2, 1), (6, 5, 2, 1)]


def test_finds_itemsets_of_all_sizes_despite_large_basket(spark):
    single_item_carts = [[product] for product in range(10, 3000) for _ in range(2)]
    baskets = make_baskets(spark, [range(3000), range(6), range(6), *single_item_carts])
    actual = tuples(
        mine_frequent_itemsets(baskets, at_least=3, one_in=10**6).filter(
            "item_count > 1"
        ),
        "product_ids",
    )
    assert actual == sorted(
        (list(subset),)
        for size in range(2, 7)
        for subset in combinations(range(6), size)
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-7, -7),
    ]
    roots = dict(
        tuples(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([999, *range(501, 600)], 500)
        | {-1: -3, -2: -3}
    )
    assert roots == expected


def solve_pagerank(lines):
    """Solve PageRank as a dense linear system and return each product's in-weight, out-weight and score."""
    index = {
        product: i
        for i, product in enumerate(sorted({product for _, _, product in lines}))
    }
    nodes_by_position = defaultdict(list)
    for order, position, product in lines:
        nodes_by_position[order, position].append(index[product])
    weights = np.zeros((len(index), len(index)))
    for (order, position), sources in nodes_by_position.items():
        weights[np.ix_(sources, nodes_by_position.get((order, position + 1), []))] += 1
    np.fill_diagonal(weights, 0)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(index)
    )
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions.T,
        np.full(len(index), 0.15 / len(index)),
    )
    return np.column_stack([list(index), weights.sum(axis=0), out_weights, scores])


def check_centrality(silver, **options):
    expected = solve_pagerank(
        tuples(silver, "order_id", "add_to_cart_order", "product_id")
    )
    actual = np.array(
        tuples(compute_product_centrality(build_cart_graph(silver), **options))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)
    assert actual[:, -1].sum() == pytest.approx(1, abs=1e-12)


def test_centrality_with_realistic_carts(spark, small_dir):
    check_centrality(load_silver(spark, small_dir))


def test_centrality_with_duplicate_positions_cycle_and_no_broadcast(spark):
    tied_lines = [
        make_event(1, product, position)
        for position in (1, 2, 3)
        for product in range(position * 4, 25)
    ]
    other_lines = [
        *make_cart(2, [1, 2, 2, 5, 1]),
        *make_cart(3, [50, 51, 50]),
        *make_cart(4, [60]),
        make_event(2, 61, 2**31 - 1),
    ]
    check_centrality(make_df(spark, tied_lines + other_lines), max_broadcast_products=0)


def test_centrality_with_single_long_cart(spark):
    check_centrality(make_df(spark, make_cart(1, range(400))))


def test_centrality_without_edges_is_uniform(spark):
    check_centrality(make_df(spark, [make_event(1, 1), make_event(2, 2)]))


def similar_pairs(silver):
    product_sets = defaultdict(set)
    for user, product in tuples(silver, "user_id", "product_id"):
        product_sets[user].add(product)
    eligible = sorted(
        (user, products)
        for user, products in product_sets.items()
        if len(products) >= 5
    )
    overlaps = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    )
    return {pair for pair in overlaps if pair[-1] >= 0.5}


def test_similar_customers_have_exact_scores_and_high_recall(spark, medium_dir):
    silver = load_silver(spark, medium_dir)
    actual = tuples(find_similar_customers(silver))
    expected = similar_pairs(silver)
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0
    )


def test_similar_customers_with_identical_product_sets_hot_buckets_and_sparse_ids(
    spark, like_a_cluster
):
    shared = [-(2**40), -1, 0, 2**15, 2**40, 2**41, 2**62]
    product_sets = (
        [shared] * 4
        + [[*shared, extra] for extra in range(1, 12)]
        + [[*shared, 1], shared[:4], shared[:4], range(5, 90)]
    )
    silver = make_df(
        spark,
        [
            line
            for user, products in enumerate(product_sets)
            for line in make_cart(user, products, user_id=user)
        ],
    )
    assert tuples(find_similar_customers(silver, tile_size=3)) == sorted(
        similar_pairs(silver)
    )


@pytest.mark.parametrize("hashes", [3, 4, 8])
def test_band_count_meets_target_miss_rate(hashes):
    assert (1 - 0.5**hashes) ** band_count(
        hashes, threshold=0.5, miss_rate=0.01
    ) <= 0.01
