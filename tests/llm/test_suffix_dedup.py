"""Test suffix sorting against Python's built-in sort, and byte-level deduplication against a brute-force reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import suffix_dedup
from cartlake.llm.corpus import encode_text, prepare_documents
from cartlake.llm.suffix_array import COVER, PERIOD, SuffixSorter
from cartlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    normalize_documents,
    corpus,
    make_overlapping_texts,
    make_random_text,
    contiguous_ranges,
)


def brute_force_dedup(documents: dict[int, str], length: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(documents.items()):
        data = text.encode()
        ngrams = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(length)
        }
        result[doc_id] = (
            len(data),
            contiguous_ranges(removed),
            bytes(byte for i, byte in enumerate(data) if i not in removed),
        )
        seen.update(ngrams)
    return result


def deduplicate(docs, length: int, **options) -> dict:
    rows = remove_repeated_bytes(docs, length, **options).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


def test_difference_cover_generates_all_residues():
    assert {(left - right) % PERIOD for left in COVER for right in COVER} == set(
        range(PERIOD)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=70),
    st.integers(1, 9),
    st.sampled_from([5, 40, 10_000]),
)
def test_sorts_suffixes_with_long_common_prefixes(pattern, repeats, bucket_size):
    text = bytes(pattern) * repeats
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_buckets_stay_small_when_all_suffixes_share_a_prefix():
    buckets = list(
        SuffixSorter(np.full(100_000, 97, np.uint8)).sorted_buckets(
            np.arange(100_000), 2000
        )
    )
    assert max(map(len, buckets)) < 5000
    assert (np.concatenate(buckets) == np.arange(100_000)[::-1]).all()


@pytest.mark.parametrize(("length", "passes"), [(50, 2), (7, 1), (1, 1), (130, 3)])
def test_dedup_matches_brute_force_on_edge_case_rows(spark, length, passes):
    doc_rows = make_overlapping_texts(length)
    assert deduplicate(
        corpus(spark, doc_rows), length, passes=passes
    ) == brute_force_dedup(normalize_documents(doc_rows), length)


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    text = "".join(Random(0).choices("abcdefgh", k=100))
    documents = {1: text[:49], 2: text[49:], 3: text, 4: f"<{text[:49]}>"}
    spans = {
        doc_id: result[1]
        for doc_id, result in deduplicate(corpus(spark, documents, 1), 50).items()
    }
    assert spans == {1: [], 2: [], 3: [(49, 100)], 4: []}


def test_skew_handling_for_hot_anchors_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MIN_HOT_PIECES", 1)
    rng = Random(3)
    boilerplate = make_random_text(rng, 9)
    documents = {
        doc_id: f"{make_random_text(rng, 3)} {boilerplate} {make_random_text(rng, 3)}"
        for doc_id in range(600)
    }
    docs = corpus(spark, documents)
    assert len(
        suffix_dedup._find_hot_anchors(
            encode_text(prepare_documents(docs)), suffix_dedup._AnchorScheme(50), 300
        )
    )
    assert deduplicate(docs, 50) == brute_force_dedup(documents, 50)


def test_handles_very_long_texts(spark):
    long_text = make_random_text(Random(1), 350_000)
    n_bytes = len(long_text.encode())
    actual = deduplicate(
        corpus(
            spark, {1: long_text, 2: f"[{long_text}]", 3: "z" * 400_000, 4: "z" * 60}
        ),
        50,
    )
    assert actual[1][:2] == (n_bytes, []) and actual[2] == (
        n_bytes + 2,
        [(1, n_bytes + 1)],
        b"[]",
    )
    assert actual[3][1] == [] and actual[4] == (60, [(0, 60)], b"")


def test_handles_empty_input(spark):
    assert deduplicate(corpus(spark, {}), 50) == {}
