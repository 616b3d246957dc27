"""Test SimHash fingerprints against a reference implementation, and groups against a pairwise comparison."""

import re
from random import Random

import pytest
import xxhash

from cartlake.llm.simhash import link_similar_fingerprints, find_near_duplicate_groups
from tests.builders import tuples
from tests.llm.corpora import (
    normalize_documents,
    brute_force_components,
    corpus,
    make_overlapping_texts,
    make_random_text,
)


def fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rng = Random(5)
    doc_rows, words = make_overlapping_texts(5), make_random_text(rng, 600).split()
    for doc_id in range(2000, 2030):
        words[rng.randrange(600)] = make_random_text(rng, 1)
        doc_rows.append((doc_id, " ".join(words)))
    doc_rows += [
        (3000, "Two Words"),
        (3001, "two\twords"),
        (3002, "TWO WÖRDS"),
        (3003, make_random_text(rng, 40_000)),
    ]

    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in normalize_documents(doc_rows).items()
    }
    groups = brute_force_components(
        fingerprints,
        lambda left, right: distance(fingerprints[left], fingerprints[right]) <= 4,
    )
    actual = tuples(find_near_duplicate_groups(corpus(spark, doc_rows), passes=2))
    assert sorted(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints]
    assert groups[1003] == 1001 and groups[3001] == 3000
    assert any(
        distance(fingerprints[doc_id], fingerprints[group]) > 4
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_connected_components_match_brute_force_at_max_distance(spark, max_distance):
    rng = Random(max_distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(400):
        base = rng.choice([*sorted(fingerprints), *[rng.getrandbits(64)] * 20])
        flipped = base ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
        )
        fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = {
        frozenset(edge)
        for edge in tuples(
            link_similar_fingerprints(fingerprints_df, max_distance, passes=3)
        )
    }
    assert brute_force_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == brute_force_components(
        fingerprints, lambda *pair: distance(*pair) <= max_distance
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(corpus(spark, {}), passes=1).collect() == []
