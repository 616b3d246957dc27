"""Test nearest-neighbour search with one-bit quantization against exact distances."""

import numpy as np
import pytest

from cartlake.llm.neighbours import (
    Quantizer,
    build_index,
    distance_bounds,
    find_nearest_neighbours,
)
from tests.builders import tuples
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    )


def search_neighbours(vectors_df, query_filter: str = "true", **options) -> list[tuple]:
    return sorted(
        tuples(
            find_nearest_neighbours(
                build_index(vectors_df), vectors_df.filter(query_filter), **options
            )
        )
    )


def test_distance_bounds_meet_confidence_level_and_prune_most_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(3, 1, (3000, 100))
    queries = rng.normal(3, 1, (20, 100))
    quantizer = Quantizer.random(vectors.mean(axis=0), seed=1)
    codes = quantizer.encode(vectors)
    lower, upper = distance_bounds(
        codes, *quantizer.directions(queries), deviations=2.5
    )
    exact = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    assert codes[0].shape == (3000, 16)
    assert (lower <= exact).mean() > 0.99 and (exact <= upper).mean() > 0.99
    assert abs(((lower + upper) / 2 - exact).mean()) < 0.002 * exact.mean()
    assert (lower <= np.sort(exact)[:, 9:10]).mean() < 0.2


@pytest.mark.parametrize("dimensions", [5, 64])
def test_recall_against_brute_force(spark, dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(3000, dimensions))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    actual = search_neighbours(
        vectors_df, "vec_id % 50 = 0", block_bytes=25 * 8 * dimensions
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3000, 50) for rank in range(1, 11)
    ]
    exact = {
        query: np.linalg.norm(vectors - vectors[query], axis=1)
        for query in range(0, 3000, 50)
    }
    assert all(
        distance == pytest.approx(exact[query][vec_id], rel=1e-14)
        for query, _, vec_id, distance in actual
    )
    assert (
        np.mean(
            [vec_id in np.argsort(exact[query])[1:11] for query, _, vec_id, _ in actual]
        )
        >= 0.98
    )


def test_breaks_ties_by_id_among_many_identical_vectors(spark):
    vectors_df = table(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(9000, -1, -1)])
    assert search_neighbours(vectors_df, "vec_id = 1", k=3) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [3.0, 0.0]),
        (1, [0.0, 4.0]),
        (1, [0.0, 4.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [3.0, 0.1])]
    )
    assert search_neighbours(vectors_df, "vec_id NOT IN (1, 2)") == [
        (0, 1, 1, 5.0),
        (0, 2, 2, 5.0),
    ]


def test_returns_no_neighbours_without_candidates(spark):
    assert (
        search_neighbours(table(spark, []))
        == search_neighbours(table(spark, [(0, [1.0])]))
        == []
    )
