"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic documents, but rarely label non-toxic ones. Unlabelled text is a mixture in which a
known fraction, the class prior, is toxic. The risk on the negative class can therefore be estimated as the loss
on unlabelled text minus the prior-weighted loss on confirmed positives. The estimate is clamped at zero,
since a model could make it negative only by overfitting (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).

The model is a logistic regression over terms: whole words, and word prefixes that act as stems. Unambiguously
toxic terms use log-scaled counts, and since weights are non-negative, padding with benign words cannot dilute them.
Ambiguous terms, which any long text may contain by chance, use log-scaled densities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.corpus import (
    BATCH_BYTES,
    chunk_by_size,
    iter_text_batches,
    prepare_documents,
)
from cartlake.workspace import materialize, release

STEM_LENGTHS = (4, 5, 6, 7)
MIN_ODDS_RATIO = 3
# Densities are per 100 words. Document lengths are smoothed so that very short texts do not get inflated values.
DENSITY_WORDS, ADDED_WORDS = 100, 50
# Scales densities to the magnitude of counts, so that regularisation affects both equally.
DENSITY_SCALE = 3
AMBIGUOUS_RIDGE = 0.3
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Features:
    """A sparse document-term matrix in coordinate (COO) format, with one row per document."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each document's features with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def mean_by_term(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the column means after multiplying each row by its weight."""
        return (
            np.bincount(
                self.columns, self.values * row_weights[self.rows], self.shape[1]
            )
            / self.shape[0]
        )


class Terms:
    """The terms in a batch of complete texts: case-folded words, marked by a trailing space, and their prefixes."""

    def __init__(self, texts: Sequence[str]):
        words = [
            pa.array(_WORD.findall(text.casefold()), pa.string()) for text in texts
        ]
        encoded = pa.concat_arrays(words).dictionary_encode()
        whole_words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        stems = (
            pc.if_else(lengths >= n, pc.utf8_slice_codeunits(whole_words, 0, n), None)
            for n in STEM_LENGTHS
        )
        self._sizes = list(map(len, words))
        self._words = encoded.indices.to_numpy()
        self._terms = pa.concat_arrays([whole_words, *stems])

    def distinct(self) -> pa.Array:
        """Return the distinct terms in the batch."""
        return self._terms.drop_null().unique()

    def features(self, vocabulary: pa.Array, is_unambiguous: np.ndarray) -> Features:
        """Return the feature matrix: log-scaled counts for unambiguous terms, log-scaled densities for the rest."""
        counts = self.counts(vocabulary)
        densities = (
            counts.values
            * DENSITY_WORDS
            / (np.take(self._sizes, counts.rows) + ADDED_WORDS)
        )
        log_counts = np.log2(1 + counts.values)
        log_densities = DENSITY_SCALE * np.log2(1 + densities)
        return replace(
            counts,
            values=np.where(is_unambiguous[counts.columns], log_counts, log_densities),
        )

    def counts(self, vocabulary: pa.Array) -> Features:
        """Count the occurrences of each vocabulary term in each text."""
        term_ids = (
            pc.index_in(self._terms, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)
        )
        matched_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[self._words])
        columns = term_ids.take(self._words[matched_positions], axis=1)
        cell_keys = (
            np.repeat(np.arange(len(self._sizes)) << 32, self._sizes)[matched_positions]
            + columns
        )
        cell_keys, counts = np.unique(cell_keys[columns >= 0], return_counts=True)
        return Features(
            (len(self._sizes), len(vocabulary)),
            cell_keys >> 32,
            cell_keys & 0xFFFFFFFF,
            counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per term. `bias` is the log-odds of a text containing none of the `terms`."""

    bias: float
    terms: pa.Array
    outright: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Score each text from 0 to 1, where 0.5 or more means likely toxic. Nulls are treated as empty strings."""
        chunks = chunk_by_size((text or "" for text in texts), len, BATCH_BYTES)
        weighted_sums = [
            Terms(chunk).features(self.terms, self.outright).times(self.weights)
            for chunk in chunks
        ]
        return _sigmoid(self.bias + np.concatenate([[], *weighted_sums]))

    def column(self, text: Column) -> Column:
        """Return a column expression for the toxicity score of `text`."""

        @F.arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            return pa.array(self.scores(value.as_py() for value in batch))

        return toxicity(F.make_valid_utf8(text.cast("string")))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` with the `score` of its full text. See the package docs for malformed row handling."""
    return prepare_documents(docs).select(
        "doc_id", model.column(F.col("text")).alias("score")
    )


def train(
    docs: DataFrame, confirmed: DataFrame, prior: float, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model with the `doc_id`s in `confirmed` as positives and all documents as unlabelled data.

    `prior` is the fraction of toxic documents in the corpus. Terms that occur in more than one positive example
    are counted across the corpus, and those significantly overrepresented in the positives are selected as
    features. The weights are fitted on at most `max_examples` positive and as many unlabelled documents,
    sampled by a hash of the id. If there are no positives or no predictive terms, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1.")
    corpus = prepare_documents(docs).withColumn("text", F.make_valid_utf8("text"))
    positive_ids = corpus.select("doc_id").join(
        confirmed.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"
    )
    positives = materialize(_sample_documents(corpus, positive_ids, max_examples))

    candidates = (
        _compute_document_frequencies(positives)
        .filter("documents > 1")
        .toDF("term", "hits")
    )
    counts = materialize(
        candidates.join(
            _compute_document_frequencies(corpus).toDF("term", "seen"), "term"
        )
    )
    n_positives = positives.count()
    n_documents = corpus.count()
    selected = counts.filter(
        is_predictive(
            F.col("hits"),
            n_positives,
            F.col("seen"),
            n_documents,
            prior,
            counts.count(),
        )
    )
    terms, positive_freq, corpus_freq = (
        column.combine_chunks() for column in selected.toArrow().sort_by("term").columns
    )
    is_unambiguous = is_unambiguously_toxic(
        positive_freq.to_numpy(),
        n_positives,
        corpus_freq.to_numpy(),
        n_documents,
        prior,
    )

    samples = positives, _sample_documents(
        corpus, corpus.select("doc_id"), max_examples
    )
    positive_features, unlabelled_features = (
        _collect_features(sample, terms, is_unambiguous) for sample in samples
    )
    bias, weights = fit_weights(
        positive_features,
        unlabelled_features,
        prior,
        ridge=AMBIGUOUS_RIDGE * ~is_unambiguous,
    )
    release(positives, counts)
    return ToxicityModel(
        bias,
        terms.filter(weights > 0),
        is_unambiguous[weights > 0],
        weights[weights > 0],
    )


def is_predictive(
    positive_freq: Column,
    n_positives: int,
    corpus_freq: Column,
    n_documents: int,
    prior: float,
    n_candidates: int,
) -> Column:
    """Test whether a term's document frequency among positives is significantly higher than the corpus predicts.

    The term must also raise the odds of toxicity by a factor of MIN_ODDS_RATIO. Otherwise, in a large corpus,
    common words would pass just because longer or heavily duplicated examples slightly inflate their frequency.
    """
    expected = corpus_freq * n_positives / max(n_documents, n_positives + 1)
    other_freq = F.greatest(corpus_freq - positive_freq, F.lit(1e-9))
    log_likelihood_ratio = positive_freq * F.log(
        positive_freq / expected
    ) + other_freq * F.log(other_freq / (corpus_freq - expected))
    toxic_fraction = prior * positive_freq / expected
    exceeds_odds_ratio = toxic_fraction * (1 - prior) > MIN_ODDS_RATIO * prior * (
        1 - toxic_fraction
    )
    return exceeds_odds_ratio & (2 * log_likelihood_ratio > math.log(n_candidates + 1))


def is_unambiguously_toxic(
    positive_freq: np.ndarray,
    n_positives: int,
    corpus_freq: np.ndarray,
    n_documents: int,
    prior: float,
) -> np.ndarray:
    """Test whether each term's estimated precision is above 50% and consistent with 100%, at two standard deviations."""
    toxic_per_positive = prior * n_documents / max(n_positives, 1)
    margin = 2 * np.sqrt(positive_freq)
    return (toxic_per_positive * (positive_freq - margin) > corpus_freq / 2) & (
        toxic_per_positive * (positive_freq + margin) >= corpus_freq
    )


def fit_weights(
    positives: Features,
    unlabelled: Features,
    prior: float,
    ridge: np.ndarray,
    lasso: float = 0.02,
    steps: int = 300,
) -> tuple[float, np.ndarray]:
    """Minimise the non-negative PU risk with logistic loss using Adam, and return the bias and weights.

    `lasso` scales the L1 penalty, which drops uninformative terms, and `ridge` scales each term's L2 penalty,
    which keeps its weight small. Both shrink in proportion to the sampling error of the positives.
    """
    prior_log_odds = math.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    theta = np.append(np.zeros(positives.shape[1]), prior_log_odds)
    if not positives.rows.size or not 0 < prior < 1:
        return prior_log_odds, theta[:-1]
    penalty = np.append(
        np.full(positives.shape[1], prior / math.sqrt(positives.shape[0])), 0
    )
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)

    def compute_gradient(features: Features, errors: np.ndarray) -> np.ndarray:
        return np.append(features.mean_by_term(errors), errors.mean())

    for step in range(1, steps + 1):
        positive_logits, unlabelled_logits = (
            features.times(theta[:-1]) + theta[-1]
            for features in (positives, unlabelled)
        )
        negative_class_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        gradient = penalty * (
            lasso + np.append(ridge, 0) * theta
        ) + prior * compute_gradient(positives, _sigmoid(positive_logits) - 1)
        if negative_class_risk > 0:
            gradient += compute_gradient(
                unlabelled, _sigmoid(unlabelled_logits)
            ) - prior * compute_gradient(positives, _sigmoid(positive_logits))
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        theta -= 0.3 * (1 - step / steps) * direction
        # Weights are non-negative, so a text with no matching terms cannot score above the prior.
        theta = np.append(np.maximum(theta[:-1], 0), min(theta[-1], prior_log_odds))
    return float(theta[-1]), theta[:-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_documents(
    corpus: DataFrame, doc_ids: DataFrame, sample_size: int
) -> DataFrame:
    """Return the documents for a deterministic sample of up to `sample_size` of the `doc_ids`."""
    sampled_ids = doc_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    return corpus.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each `term` with the number of `documents` that contain it."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_batches(batches, 2 * BATCH_BYTES):
            terms = Terms(texts)
            vocabulary = terms.distinct()
            doc_counts = np.bincount(
                terms.counts(vocabulary).columns, minlength=len(vocabulary)
            )
            yield pa.record_batch({"term": vocabulary, "documents": doc_counts})

    partial_counts = docs.mapInArrow(count_partition, "term string, documents long")
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def _collect_features(
    sample: DataFrame, vocabulary: pa.Array, is_unambiguous: np.ndarray
) -> Features:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_batches(batches):
            features = Terms(texts).features(vocabulary, is_unambiguous)
            offsets = np.searchsorted(
                features.rows, np.arange(len(doc_ids) + 1)
            ).astype(np.int32)
            downcast_arrays = features.columns.astype(np.int32), features.values.astype(
                np.float32
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, entries)
                for entries in downcast_arrays
            )
            yield pa.record_batch(
                [doc_ids, *list_arrays], ["doc_id", "columns", "values"]
            )

    encoded = sample.mapInArrow(
        encode_partition, "doc_id long, columns array<int>, values array<float>"
    )
    table = encoded.toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    entries = pc.list_parent_indices(columns), columns.flatten(), values.flatten()
    return Features(
        (len(table), len(vocabulary)), *(array.to_numpy() for array in entries)
    )
