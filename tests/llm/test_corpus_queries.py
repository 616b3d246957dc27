"""Test corpus queries on realistic tables against reference SQL, brute force or held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.corpus import load
from cartlake.statements import load_statement
from tests.builders import tuples
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["suffix_array_dedup", "substring_dedup", "benchmark_decontamination"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, small_dir),
        run_sql(small_dir, load_statement(name)),
    )


def test_nearest_neighbour_recall(spark, medium_dir):
    ids, vectors = map(
        np.array,
        zip(*tuples(load(spark, medium_dir, "embeddings"), "vec_id", "embedding")),
    )
    expected = {
        (query_id, neighbour)
        for query_id, query in zip(ids, vectors)
        if query_id % 100 == 0
        for neighbour in ids[np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]]
    }
    actual = tuples(queries.nearest_neighbours(spark, medium_dir), "query_id", "vec_id")
    assert (
        len(actual) == len(expected)
        and len(expected.intersection(actual)) >= 0.95 * len(expected) > 0
    )


def test_toxicity_model_generalizes_without_label_leakage(spark, medium_dir):
    docs, labels = (load(spark, medium_dir, name) for name in ("documents", "labels"))
    rows = (
        queries.toxicity_scores(spark, medium_dir)
        .join(labels, "doc_id")
        .join(docs, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0]
    assert held_out == [row for row in rows if row.held_out]
    assert (
        sum(row.predicted != row.toxic for row in held_out)
        <= sum(row.toxic for row in held_out) / 2
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    retrained_model = queries.train_toxicity_model(
        docs, labels.withColumn("toxic", F.when(is_held_out, 1).otherwise(labels.toxic))
    )
    assert retrained_model.scores(row.text for row in rows) == pytest.approx(
        [row.score for row in rows]
    )
