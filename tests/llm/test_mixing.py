"""Test water-filling against hand-computed targets and verify the sampling guarantees."""

from collections import Counter
from random import Random

import pytest

from cartlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix, water_fill
from tests.builders import tuples
from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns


def documents(spark, rows: list[tuple]):
    full_rows = [(doc_id, text, None, source) for doc_id, text, source in rows]
    return with_conflicting_columns(spark.createDataFrame(full_rows, DOCUMENT_SCHEMA))


def compute_targets(
    spark, sizes: dict, weights: list[tuple], share: float = 1.0
) -> dict:
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets_df = water_fill(
        sources_df,
        spark.createDataFrame(weights, "source string, weight double"),
        share,
        3,
    )
    return {row.source: row.target for row in targets_df.collect()}


def test_redistributed_excess_can_cap_another_source(spark):
    targets = compute_targets(
        spark,
        {"a": 10, "b": 100, "c": 890, None: 0},
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 5.0)],
    )
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 670, None: 0})


def test_handles_edge_case_weights_and_budget_exceeding_all_caps(spark):
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 1.0),
        ("c", -1.0),
        ("d", None),
        ("e", float("nan")),
        ("z", 9.0),
    ]
    sizes = dict.fromkeys("abcdef", 10)
    zero_targets = dict.fromkeys("cdef", 0)
    assert compute_targets(spark, sizes, weights, share=0.5) == pytest.approx(
        {"a": 20, "b": 10, **zero_targets}
    )
    assert compute_targets(spark, sizes, weights, share=9.0) == pytest.approx(
        {"a": 30, "b": 30, **zero_targets}
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (doc_id, "x", source)
            for doc_id, source in enumerate(["é", None, "a", "B", "", "a"])
        ],
    )
    weights = {
        row.source: row.weight
        for row in assign_cyclic_weights(docs, (5, 2, 1)).collect()
    }
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, None: 2}


def test_plan_is_deterministic_and_within_half_a_document_of_each_target(
    spark, like_a_cluster
):
    rng = Random(0)
    sources = rng.choices(["hot", "b", "c", "d", None], [60, 2, 25, 8, 5], k=900)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights).collect()

    sampled_sizes = Counter()
    targets = {row.source: row.target for row in plan}
    for row in plan:
        sampled_sizes[row.source] += row.size * row.copies
        assert row.copies <= 3 and abs(row.copies - row.target / row.source_size) < 1
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert set(plan_mix(docs.repartition(5), weights).collect()) == set(plan)
    assert set(plan_mix(docs, weights, seed=1).collect()) != set(plan)


def test_mix_handles_edge_case_rows(spark):
    long_text = "w w\n" * 200_000
    rows = [
        (1, "a b", "a"),
        (1, "a b", "a"),
        (2, None, "a"),
        (3, " ", None),
        (4, long_text, "b"),
        (None, "lost", "c"),
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert sorted(tuples(plan, "doc_id", "size", "copies")) == [
        (1, 2, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 200_000, 1),
    ]
    mixed_df = apply_mix(docs, plan)
    assert sorted(tuples(mixed_df, "doc_id", "epoch")) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (4, 1),
    ]
    assert sorted(mixed_df.columns) == sorted(docs.columns)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
