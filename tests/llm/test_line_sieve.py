"""Test that the prefilter keeps every line with a near-duplicate and cheaply discards unique lines."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import line_sieve
from cartlake.llm.line_sieve import prefilter_lines
from cartlake.workspace import materialize
from tests.builders import tuples
from tests.costs import measure_shuffle
from tests.llm.test_line_dedup import is_similar


def make_lines_df(spark: SparkSession, lines: list[list[int]]) -> DataFrame:
    rows = [(line_id, len(line), line) for line_id, line in enumerate(lines)]
    return materialize(
        spark.createDataFrame(rows, "id long, n_words int, symbols array<long>")
    )


@pytest.mark.parametrize(
    "percent, sample_step", [(40, 512), (60, 512), (80, 1), (90, 512)]
)
def test_prefilter_keeps_all_near_duplicates(spark, monkeypatch, percent, sample_step):
    monkeypatch.setattr(line_sieve, "RUNS_PER_BUCKET", 300)
    monkeypatch.setattr(line_sieve, "SAMPLE_STEP", sample_step)
    rng, lines = Random(percent), [[0] * 30, [0] * 31]
    for size in range(1, 31):
        for n_deleted, n_inserted in [(0, 1), (1, 0), (1, 1)]:
            words = rng.sample(range(1, 10**9), size)
            lines.append(list(words))
            # Evenly spaced edits are the worst case because they break the most n-grams.
            n_edits = size * (100 - percent) // (100 if n_deleted else percent)
            for edit in reversed(range(n_edits)):
                pos = edit * size // n_edits
                words[pos : pos + n_deleted] = rng.sample(range(1, 10**9), n_inserted)
            lines.append(words)
    n_similar = len(lines)
    lines += [rng.sample(range(1, 10**9), 20) for _ in range(20)]
    pairs = combinations(range(len(lines)), 2)
    expected = {
        (line_id,)
        for pair in pairs
        if is_similar(lines[pair[0]], lines[pair[1]], percent)
        for line_id in pair
    }
    assert len(expected) == n_similar
    assert (
        set(tuples(prefilter_lines(make_lines_df(spark, lines), percent / 100), "id"))
        == expected
    )


def test_shuffles_ngrams_without_word_arrays(spark, like_a_cluster):
    symbols = F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda pos: F.xxhash64("id", pos)
    )
    lines_df = materialize(
        spark.range(1000).withColumns({"n_words": F.lit(200), "symbols": symbols})
    )
    assert (
        measure_shuffle(spark, lambda: prefilter_lines(lines_df, 0.8)).shuffled_bytes
        < 14 * 200_000
    )


def test_large_corpus_shuffles_only_half_of_its_ngrams_at_a_time(spark, monkeypatch):
    shuffle_bytes = []
    original_materialize = line_sieve.materialize_in_turn

    def spy_materialize(*parts):
        shuffle_bytes.extend(
            measure_shuffle(spark, part.collect).shuffled_bytes for part in parts
        )
        return original_materialize(*parts)

    monkeypatch.setattr(line_sieve, "materialize_in_turn", spy_materialize)
    # The last ten lines are duplicates of the first ten.
    symbols = F.transform(
        F.sequence(F.lit(1), F.lit(1000)),
        lambda pos: F.xxhash64(F.col("id") % 7990, pos),
    )
    lines_df = materialize(
        spark.range(8000).withColumns({"n_words": F.lit(1000), "symbols": symbols})
    )
    assert sorted(tuples(prefilter_lines(lines_df, 0.8), "id")) == [
        (i,) for i in (*range(10), *range(7990, 8000))
    ]
    assert max(shuffle_bytes) < 5 * 8_000_000
