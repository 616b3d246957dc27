"""Test substring deduplication by window-length doubling against a brute-force count of all windows."""

from collections import Counter
from random import Random

import pytest

from cartlake.llm import substring_dedup
from cartlake.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    normalize_documents,
    corpus,
    make_overlapping_texts,
    make_random_text,
    contiguous_ranges,
)


def brute_force_dedup(documents: dict[int, str], window: int) -> dict:
    doc_words = {
        doc_id: tuple(text.encode().split()) for doc_id, text in documents.items()
    }
    doc_ngrams = {
        doc_id: [words[i : i + window] for i in range(len(words) - window + 1)]
        for doc_id, words in doc_words.items()
    }
    counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    result = {}
    for doc_id, words in doc_words.items():
        starts = [i for i, ngram in enumerate(doc_ngrams[doc_id]) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        deduped_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result[doc_id] = len(words), contiguous_ranges(removed), deduped_bytes.decode()
    return result


def deduplicate(docs, window: int, **options) -> dict:
    rows = remove_repeated_windows(docs, window, **options).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_words, list(map(tuple, row.spans)), row.text) for row in rows
    }


@pytest.mark.parametrize(
    ("window", "first_length", "passes"), [(35, 9, 2), (6, 1, 1), (4, 9, 3), (1, 1, 1)]
)
def test_dedup_matches_brute_force_on_edge_case_rows(
    spark, window, first_length, passes
):
    doc_rows = make_overlapping_texts(window)
    actual = deduplicate(
        corpus(spark, doc_rows), window, first_length=first_length, passes=passes
    )
    assert actual == brute_force_dedup(normalize_documents(doc_rows), window)


def test_keeps_window_whose_halves_repeat_in_different_documents(spark):
    words = make_random_text(Random(2), 35).split()
    documents = {1: " ".join(words), 2: " ".join(words[:34]), 3: " ".join(words[1:])}
    assert [
        spans for _, spans, _ in deduplicate(corpus(spark, documents), 35).values()
    ] == [[], [], []]


def test_doubling_stops_early_when_no_candidates_remain(spark, monkeypatch):
    released_levels = []
    monkeypatch.setattr(substring_dedup, "release", released_levels.append)
    shared_text = make_random_text(Random(4), 5)
    actual = deduplicate(
        corpus(spark, {1: shared_text, 2: shared_text}), 4096, first_length=2
    )
    assert len(released_levels) == 2 and actual == {
        1: (5, [], shared_text),
        2: (5, [], shared_text),
    }


def test_handles_very_long_texts(spark):
    long_text = make_random_text(Random(1), 350_000)
    actual = deduplicate(
        corpus(spark, {1: long_text, 2: f"[ {long_text} ]", 3: "z " * 200_000}), 35
    )
    assert actual == {
        1: (350_000, [(0, 350_000)], ""),
        2: (350_002, [(1, 350_001)], "[ ]"),
        3: (200_000, [(0, 200_000)], ""),
    }


def test_handles_empty_input(spark):
    assert deduplicate(corpus(spark, {}), 35) == {}
