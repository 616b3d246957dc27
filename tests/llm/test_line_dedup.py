"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from functools import cache
from random import Random

import pytest
from xxhash import xxh64_intdigest

from cartlake.llm import line_dedup
from cartlake.llm.corpus import prepare_documents
from cartlake.llm.line_dedup import (
    MAX_FEATURES,
    dedup_lines,
    line_dedup_report,
    compute_line_fingerprints,
)
from tests.builders import tuples
from tests.costs import measure_shuffle
from tests.llm.corpora import (
    normalize_documents,
    brute_force_components,
    corpus,
    make_overlapping_texts,
    make_random_text,
)


def tokenize(line: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W\d_]+", line.lower()))


@cache
def fingerprint(words: tuple[str, ...]) -> list[int]:
    signed_hashes = sorted(
        (xxh64_intdigest(word.encode(), 42) + 2**63) % 2**64 - 2**63
        for word in set(words)
    )
    high_hashes = signed_hashes[:MAX_FEATURES]
    low_hashes = [
        xxh64_intdigest(value.to_bytes(8, "little", signed=True), 42)
        for value in high_hashes
    ]
    return [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        for hashes in (high_hashes, low_hashes)
    ]


def edit_distance(left: tuple, right: tuple) -> int:
    row = range(len(right) + 1)
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_similar(left: tuple, right: tuple, percent: int) -> bool:
    max_edits = max(len(left), len(right)) * (100 - percent) // 100
    # Each word missing from the other line costs an edit; this cheap lower bound rejects most pairs.
    return (
        len(set(left) - set(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def brute_force_dedup(documents: dict[int, str], percent: int = 80) -> list[tuple]:
    tokenized_lines = {
        tokenize(line) for text in documents.values() for line in text.split("\n")
    }
    groups = brute_force_components(
        tokenized_lines, lambda *pair: is_similar(*pair, percent)
    )
    seen, result = set(), []
    for doc_id, text in sorted(documents.items()):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not tokenize(line) or groups[tokenize(line)] not in seen:
                kept_lines.append(line)
            seen.add(groups[tokenize(line)])
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def test_fingerprints_match_reference_across_line_lengths(spark):
    rng = Random(0)
    lines = [make_random_text(rng, size) for size in (0, 1, 2, 6, 7, 8, 14, 15, 300)]
    lines.append(
        " ".join(
            f"{word}x{other}"
            for word in lines[-1].split()
            for other in lines[-1].split()[:150]
        )
    )
    assert len(set(tokenize(lines[-1]))) > MAX_FEATURES
    rows = (
        compute_line_fingerprints(
            prepare_documents(corpus(spark, {1: "\n".join(lines)}))
        )
        .orderBy("number")
        .collect()
    )
    assert [[row.high % 2**64, row.low % 2**64] for row in rows] == [
        fingerprint(tokenize(line)) for line in lines
    ]


def test_removes_boilerplate_differing_in_case_numbers_and_punctuation(spark):
    docs = corpus(
        spark,
        {
            7: "© 2019 Acme Inc. All rights reserved.\n\n-----\nApples are red.",
            3: "Pears are green.\n\n-----\n2024 ACME Inc — all rights reserved!\r\nPears are green",
            9: "apples, are red",
            11: None,
        },
    )
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == docs.columns
    assert dict(tuples(deduped_df, "doc_id", "text")) == {
        3: "Pears are green.\n\n-----\n2024 ACME Inc — all rights reserved!\r",
        7: "\nApples are red.",
        9: "",
        11: None,
    }


def test_treats_numbers_and_symbols_as_tokens(spark):
    # The phone number is made up for the test.
    non_alpha_lines = ["+1 555 0100", "🎉🎉🎉", "٣٤٥", "* * *", "1 2 3 4 5 6 7 8 9 10"]
    lines = ["Total | 10 | 20 | 30 | 40", "Rated 👍", "Balance 5", "x < y"]
    distinct_lines = [
        "Total | 11 | 21 | 31 | 41",
        "Rated 👎",
        "Balance -5",
        "x > y",
        "- - -",
        " ",
    ]
    duplicate_lines = [f"\t{line} \r" for line in non_alpha_lines] + [
        "1 2 3 4 5 6 7 8 9 11"
    ]
    first_text = "\n".join([*non_alpha_lines, *lines, " "])
    deduped_df = dedup_lines(
        corpus(spark, {1: first_text, 2: "\n".join(duplicate_lines + distinct_lines)})
    )
    assert dict(tuples(deduped_df, "doc_id", "text")) == {
        1: first_text,
        2: "\n".join(distinct_lines),
    }


@pytest.mark.parametrize("max_leaders", [0, 2])
def test_dedup_matches_brute_force_on_skewed_buckets_and_edge_cases(
    spark, monkeypatch, max_leaders
):
    monkeypatch.setattr(line_dedup, "MAX_LEADERS", max_leaders)
    monkeypatch.setattr(line_dedup, "LINES_PER_TILE", 20)
    rng, lines = Random(8), []
    edited = make_random_text(rng, 150).split()
    for _ in range(25):
        edited[rng.randrange(150)] = make_random_text(rng, 1)
        lines.append(" ".join(edited))
    # Fingerprints ignore word order, so all these lines share a bucket regardless of their edit distance.
    shuffled = make_random_text(rng, 20).split()
    for step in range(120):
        for _ in range(1 if step % 15 else 9):
            left, right = rng.sample(range(20), 2)
            shuffled[left], shuffled[right] = shuffled[right], shuffled[left]
        lines.append(" ".join(shuffled))
    rng.shuffle(lines)
    doc_rows = make_overlapping_texts(8) + [
        (2000 + i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)
    ]

    expected = brute_force_dedup(normalize_documents(doc_rows))
    assert sorted(tuples(line_dedup_report(corpus(spark, doc_rows)))) == expected
    assert (
        9
        <= sum(
            n_lines - n_removed
            for doc_id, n_lines, n_removed, _ in expected
            if 2000 <= doc_id < 3000
        )
        < 25
    )


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_dedup_matches_brute_force_around_similarity_threshold(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", 4000)
    rng, lines = Random(percent), []
    for size in [*range(1, 42), 60, 100] * 3:
        # About half of the lines use a tiny vocabulary to produce repeated segments.
        words = rng.choices(make_random_text(rng, rng.choice([3, 500])).split(), k=size)
        lines.append(" ".join(words))
        edit_ops = rng.choice([[(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]])
        for _ in range(size * (100 - percent) // 100 + rng.randint(0, 1)):
            pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                edit_ops
            )
            words[pos : pos + n_deleted] = make_random_text(rng, n_inserted).split()
        lines.append(" ".join(words))
    rng.shuffle(lines)
    documents = dict(enumerate(lines))
    expected = brute_force_dedup(documents, percent)
    assert (
        sorted(tuples(line_dedup_report(corpus(spark, documents), percent / 100)))
        == expected
    )
    assert 50 < sum(n_removed for _, _, n_removed, _ in expected) < len(lines) // 2


def test_removes_all_paragraphs_differing_by_one_word(spark):
    rng = Random(6)
    originals = [make_random_text(rng, 100) for _ in range(200)]
    edited = [
        f"{make_random_text(rng, 1)} {line.split(maxsplit=1)[1]}" for line in originals
    ]
    report = line_dedup_report(
        corpus(spark, {1: "\n".join(originals), 2: "\n".join(edited)})
    )
    removed_counts = dict(tuples(report, "doc_id", "n_removed"))
    assert removed_counts[1] == 0 and removed_counts[2] == 200


def test_removes_very_long_near_duplicate_line(spark):
    words = make_random_text(Random(2), 3000).split() * 100
    edited = [word for pos, word in enumerate(words) if pos % 50_000]
    report = line_dedup_report(corpus(spark, {1: " ".join(words), 2: " ".join(edited)}))
    assert tuples(report, "doc_id", "n_removed") == [(1, 0), (2, 1)]


def test_handles_empty_input(spark):
    assert dedup_lines(corpus(spark, {})).collect() == []


@pytest.fixture
def proposed_pairs(monkeypatch):
    """Record the number of candidate pairs produced by each segment search pass."""
    counts = []
    original_segment_pairs = line_dedup._segment_pairs

    def spy_segment_pairs(*args):
        pairs = original_segment_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(line_dedup, "_segment_pairs", spy_segment_pairs)
    return counts


def test_dissimilar_lines_with_common_prefix_are_not_paired(spark, proposed_pairs):
    rng = Random(3)
    prefix = make_random_text(rng, 20)
    documents = {
        doc_id: f"{prefix} {make_random_text(rng, 20)}" for doc_id in range(300)
    }
    assert (
        line_dedup_report(corpus(spark, documents)).filter("n_removed > 0").count() == 0
    )
    assert sum(proposed_pairs) < len(documents)


def test_clusters_many_near_duplicates_without_pair_explosion(spark, proposed_pairs):
    rng = Random(4)
    # The shared passage has few distinct words, so each line's unique prefix dominates its fingerprint.
    passage = " ".join(rng.choices(make_random_text(rng, 4).split(), k=48))
    documents = {
        doc_id: f"{make_random_text(rng, rng.randint(9, 12))} {passage}"
        for doc_id in range(300)
    }
    assert tuples(
        line_dedup_report(corpus(spark, documents)).filter("n_removed = 0"), "doc_id"
    ) == [(0,)]
    assert sum(proposed_pairs) < len(documents)


def test_repetitive_lines_are_paired_only_if_they_repeat_the_same_words(
    spark, proposed_pairs
):
    rng = Random(5)
    vocabularies = [
        ["again", "more", *make_random_text(rng, 4).split()] for _ in range(200)
    ]
    vocabularies.append([*vocabularies[0][:5], "other"])
    lines = [
        " ".join(word for word in words for _ in range(30)) for words in vocabularies
    ]
    assert tuples(
        line_dedup_report(corpus(spark, dict(enumerate(lines)))).filter(
            "n_removed > 0"
        ),
        "doc_id",
    ) == [(200,)]
    assert sum(proposed_pairs) < len(lines)


def test_shared_passage_is_stored_once_instead_of_per_segment(spark, monkeypatch):
    hit_counts = []
    original_segment_hits = line_dedup._segment_hits

    def spy_segment_hits(*args):
        hits = original_segment_hits(*args)
        hit_counts.append(hits.count())
        return hits

    monkeypatch.setattr(line_dedup, "_segment_hits", spy_segment_hits)
    rng = Random(7)
    lines = [
        f"{make_random_text(rng, 20)} {passage}"
        for passage in [make_random_text(rng, 80) for _ in range(50)] * 2
    ]
    report = line_dedup_report(corpus(spark, dict(enumerate(lines))))
    assert sorted(tuples(report.filter("n_removed > 0"), "doc_id")) == [
        (doc_id,) for doc_id in range(50, 100)
    ]
    assert sum(hit_counts) <= 2 * len(lines)


def test_many_near_misses_match_brute_force_without_pair_explosion(
    spark, monkeypatch, proposed_pairs
):
    monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", 1000)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_KEYS", 0)
    rng = Random(9)
    # All prefixes share a small vocabulary, so the mask filter cannot distinguish these lines.
    passage = make_random_text(rng, 32)
    vocabulary = make_random_text(rng, 12).split()
    prefixes = [
        " ".join(rng.choices(vocabulary, k=size))
        for size in [8, 11, 14, 17, 20, 22] * 15
    ]
    documents = {
        doc_id: f"{prefix} {passage}" for doc_id, prefix in enumerate(prefixes)
    }
    expected = brute_force_dedup(documents)
    assert sorted(tuples(line_dedup_report(corpus(spark, documents)))) == expected
    assert 20 < sum(n_removed for _, _, n_removed, _ in expected) < 70
    assert sum(proposed_pairs) < len(documents)


def test_mostly_unique_lines_are_searched_in_one_pass_without_logging(
    spark, monkeypatch, capsys
):
    calls = []
    original_segment_hits = line_dedup._segment_hits

    def spy_segment_hits(*args):
        calls.append(args)
        return original_segment_hits(*args)

    monkeypatch.setattr(line_dedup, "_segment_hits", spy_segment_hits)
    monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", 200)
    rng = Random(10)
    lines = [make_random_text(rng, 30) for _ in range(200)]
    documents = dict(
        enumerate(lines + [f"{make_random_text(rng, 2)} {line}" for line in lines[:10]])
    )
    assert sorted(
        tuples(line_dedup_report(corpus(spark, documents)))
    ) == brute_force_dedup(documents)
    assert (len(calls), capsys.readouterr().out) == (1, "")


def test_only_buckets_that_remain_large_are_compared_to_leaders(spark, monkeypatch):
    compared_counts = []
    original_materialize = line_dedup.materialize_in_turn

    def spy_materialize(*parts):
        df = original_materialize(*parts)
        if "role" in df.columns:
            compared_counts.append(df.count())
        return df

    monkeypatch.setattr(line_dedup, "materialize_in_turn", spy_materialize)
    dissimilar = [letter * 10 for letter in "abcdefghijklmnopqrst"]
    variants = [f"123456789{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    buckets = [dissimilar, dissimilar[:17], variants, *[variants[:2]] * 500]
    rows = [
        (i, 100 * i + j, len(bucket), text)
        for i, bucket in enumerate(buckets)
        for j, text in enumerate(bucket)
    ]
    edges = tuples(
        line_dedup._build_bucket_edges(
            spark.createDataFrame(rows, ["bucket", "line", "size", "spelling"]), 0.8
        )
    )
    assert {line_id for edge in edges if edge[0] != edge[1] for line_id in edge} == {
        row[1] for row in rows if row[0] > 1
    }
    assert compared_counts == [20 + 17 + 26, 19 + 16, 18, 17]


def test_ngrams_of_common_passage_are_not_shuffled(spark, monkeypatch):
    shuffle_metrics = []
    original_segment_hits = line_dedup._segment_hits

    def spy_segment_hits(*args):
        hits = original_segment_hits(*args)
        shuffle_metrics.append(measure_shuffle(spark, hits.collect))
        return hits

    monkeypatch.setattr(line_dedup, "_segment_hits", spy_segment_hits)
    rng = Random(11)
    passage = make_random_text(rng, 100)
    documents = {
        doc_id: f"{make_random_text(rng, 4)} {passage}" for doc_id in range(200)
    }
    assert tuples(
        line_dedup_report(corpus(spark, documents)).filter("n_removed = 0"), "doc_id"
    ) == [(0,)]
    assert (
        0
        < sum(metrics.shuffled_rows for metrics in shuffle_metrics)
        < 30 * len(documents)
    )
