"""Test positive-unlabelled learning against held-out labels. The toxic words are made up for the test."""

from random import Random

import numpy as np
import pytest

from cartlake.llm.toxicity import score_documents, train
from tests.builders import tuples
from tests.llm.corpora import corpus, make_random_text

TOXIC_WORDS = ("zorgl", "quax", "wibbot")


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Build a corpus where every fifth document contains one to three toxic words with random suffixes."""
    rng, documents = Random(4), {}
    for doc_id in range(1500):
        words = make_random_text(rng, rng.randint(5, 150)).split()
        for _ in range(0 if doc_id % 5 else rng.randint(1, 3)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(TOXIC_WORDS) + make_random_text(rng, 1)[:2],
            )
        documents[doc_id] = " ".join(words)
    return documents


def make_confirmed_df(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(scope="module")
def model(spark, texts):
    """Train with a quarter of the toxic documents labelled; treating the rest as negatives would miss every toxic word."""
    return train(
        corpus(spark, texts),
        make_confirmed_df(spark, [*range(0, 1500, 20), 0, None, 99_999]),
        prior=0.2,
    )


def test_detects_unlabelled_toxic_documents(spark, texts, model):
    scores = dict(tuples(score_documents(corpus(spark, texts), model)))
    assert (
        np.mean(
            [
                scores[doc_id] >= 0.5
                for doc_id in texts
                if doc_id % 20 and not doc_id % 5
            ]
        )
        > 0.97
    )
    assert np.mean([scores[doc_id] >= 0.5 for doc_id in texts if doc_id % 5]) < 0.01


def test_scores_edge_case_rows_and_detects_toxicity_despite_padding(spark, model):
    padding = "friendly words " * 200_000
    doc_rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, padding),
        (4, padding + "QUAXy! Zorglish."),
        (None, "quax"),
    ]
    scores = dict(tuples(score_documents(corpus(spark, doc_rows), model)))
    assert (
        0 < scores[1] == scores[2] == scores[3] < 0.2
        and 0.5 < scores[4] <= 1
        and len(scores) == 4
    )
    assert score_documents(corpus(spark, {}), model).collect() == []


def test_long_text_with_incidental_ambiguous_word_is_not_flagged(spark):
    rng, documents = Random(5), {}
    for doc_id in range(600):
        n_words = rng.choice([40, 60, 80, 100] * 3 + [1200])
        term_frequency = 0.004 if doc_id % 5 else 0.08
        documents[doc_id] = make_random_text(rng, n_words) + " quax" * round(
            n_words * term_frequency
        )
    model = train(
        corpus(spark, documents), make_confirmed_df(spark, range(0, 600, 10)), prior=0.2
    )
    flagged = model.scores(documents.values()) >= 0.5
    assert np.mean([flagged[doc_id] for doc_id in documents if doc_id % 5]) < 0.01
    assert np.mean(flagged[5::10]) > 0.95


def test_rare_toxic_word_is_selected_despite_many_more_frequent_terms(spark):
    benign_text = " ".join(f"{i:04x}word" for i in range(11_000))
    # Twenty examples are enough for a word to count as unambiguously toxic, regardless of text length.
    documents = {
        doc_id: benign_text + " quax" * 3 * (doc_id < 20) for doc_id in range(110)
    }
    model = train(
        corpus(spark, documents), make_confirmed_df(spark, range(22)), prior=0.2
    )
    assert "quax" in model.terms.to_pylist()
    assert list(model.scores([documents[0], benign_text]) >= 0.5) == [True, False]


def test_training_on_capped_sample_is_independent_of_partitioning(spark, texts):
    confirmed_df = make_confirmed_df(spark, range(0, 1500, 5))
    model_a, model_b = (
        train(
            corpus(spark, texts, n_partitions),
            confirmed_df,
            prior=0.2,
            max_examples=200,
        )
        for n_partitions in (1, 4)
    )
    assert (
        model_a.terms == model_b.terms
        and (model_a.weights == model_b.weights).all()
        and "quax" in model_a.terms.to_pylist()
    )


@pytest.mark.parametrize("documents", [{}, {1: None, 2: "some words"}])
def test_scores_fall_back_to_prior_without_usable_training_data(spark, documents):
    model = train(corpus(spark, documents), make_confirmed_df(spark, [1]), prior=0.3)
    assert model.scores(["", "quax"]) == pytest.approx([0.3, 0.3])
