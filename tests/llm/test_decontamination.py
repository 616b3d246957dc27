"""Test the positional index against a brute-force scan."""

import re
from random import Random

import pytest

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.phrase_index import build_index, search
from cartlake.workspace import materialize
from tests.builders import tuples
from tests.llm.corpora import (
    normalize_documents,
    corpus,
    make_overlapping_texts,
    make_random_text,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_occurrences(
    words: list[str], phrase: list[str], slack: int = 0
) -> list[tuple[int, int]]:
    spans = []
    for start in (
        pos for pos, word in enumerate(words) if phrase and word == phrase[0]
    ):
        num_matched = 0
        for pos in range(start, min(len(words), start + len(phrase) + slack)):
            num_matched += words[pos] == phrase[num_matched]
            if num_matched == len(phrase):
                spans.append((start, pos + 1))
                break
    return spans


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("slack", [0, 1, 3])
def test_phrase_and_proximity_search_match_brute_force(spark, slack):
    rng = Random(slack)

    def make_skewed_text(num_words: int) -> str:
        return " ".join(rng.choices("abcde", [16, 8, 4, 2, 1], k=num_words))

    documents = {doc_id: make_skewed_text(rng.randint(0, 40)) for doc_id in range(50)}
    items = [
        (item_id, make_skewed_text(rng.randint(1, 7))) for item_id in range(25)
    ] + [(25, "a unheard"), (26, "?")]
    index_df = materialize(build_index(corpus(spark, documents), segment_bytes=300))
    assert index_df.select("segment").distinct().count() > 5
    assert sorted(
        tuples(search(index_df, benchmark(spark, items), slack=slack, block_bytes=100))
    ) == sorted(
        (str(item_id), doc_id, *span)
        for item_id, item in items
        for doc_id, text in documents.items()
        for span in find_occurrences(tokenize(text), tokenize(item), slack)
    )


def test_contamination_matches_brute_force_on_edge_cases(spark):
    rng, pairs = Random(7), make_overlapping_texts(7)
    long_text = make_random_text(rng, 30_000)
    pairs.append((5000, long_text))
    items = [(i, ", ".join(pairs[i][1].split()[3 : 3 + i])) for i in range(1, 25)]
    items += [items[12], (13, pairs[30][1]), (None, pairs[31][1])]
    items += [(40, None), (41, ""), (42, "A a!"), (43, long_text[-300:])]

    expected = {}
    for doc_id, text in normalize_documents(pairs).items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item in items:
            terms = tokenize(item)
            for start in range(max(1, len(terms) - 9)):
                for span in find_occurrences(words, terms[start : start + 10]):
                    hit_positions.update(range(*span))
                    matched_ids.add(item_id)
        expected[doc_id] = (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
            bool(hit_positions),
        )

    report_df = find_contamination(corpus(spark, pairs), benchmark(spark, items))
    rows = report_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sorted(map(tuple, rows)) == list(expected.values())
    assert expected[5000][4] and not expected[1001][4]


def test_empty_tables(spark):
    assert (
        find_contamination(corpus(spark, {}), benchmark(spark, [(1, "a b")])).collect()
        == []
    )
    report_df = find_contamination(
        corpus(spark, {1: "a b", 2: None}), benchmark(spark, [])
    )
    assert sorted(tuples(report_df, "doc_id", "n_words", "n_hit", "contaminated")) == [
        (1, 2, 0, False),
        (2, 0, 0, False),
    ]
