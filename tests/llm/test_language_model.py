"""Tests for the language model: exact counts, gradients, normalisation and held-out likelihood."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm import jobs
from plaudit.llm.language_model import LanguageModelSettings, fit_language_model
from plaudit.llm.log_bilinear import (
    Groups,
    Tokens,
    contrastive_gradients,
    init_weights,
    log_probabilities,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_fold, split_lowercase_words
from tests.support import assert_same_rows, settings

SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def expected_scores(rows, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), int(
            smoothed_total - 0.5 * (len(counts) + 1)
        ), base_score


def test_job_counts_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, stored_documents
):
    texts = [(row["doc_id"], row["text"]) for row in stored_documents]
    rows = jobs.language_model_scores(spark, data_dir).collect()
    expected = expected_scores(
        texts, [text for doc_id, text in texts if not in_fold(doc_id, 5, 1)]
    )
    assert_same_rows([[row[name] for name in SCORE_COLUMNS] for row in rows], expected)
    assert all(row.held_out == in_fold(row.doc_id, 5, 1) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.25 * sum(
        row.n_tokens for row in held_out
    )


def test_scores_edge_case_rows_when_most_words_require_a_join(odd_docs, no_broadcasts):
    model = fit_language_model(
        odd_docs.filter("lang = 'en'"), LanguageModelSettings(resident_words=3)
    )
    scores = model.score(odd_docs)
    assert_same_rows(
        scores.select(*SCORE_COLUMNS),
        expected_scores(
            EDGE_CASE_ROWS, [row[1] for row in EDGE_CASE_ROWS if row[2] == "en"]
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_learns_word_order_regardless_of_partitioning_and_probabilities_sum_to_one(
    spark,
):
    words = ["one", "two", "three", "thrice", "five"]
    docs = documents(spark, [(n, " ".join(words * (1 + n % 4))) for n in range(400)])
    options = LanguageModelSettings(
        context=1, word_units=2, initial_units=1, groups=2, shard_tokens=1500
    )
    model = fit_language_model(docs, options)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        refitted_model = fit_language_model(docs.repartition(7), options)
    for name, values in model.weights.items():
        np.testing.assert_allclose(refitted_model.weights[name], values, 0, 1e-5)

    # Complete the vocabulary with two unseen words: one in a prefix class and one that matches no class.
    vocabulary = [*words, "thousand", "million"]
    texts = [" ".join(words), " ".join(words[::-1]), "", *vocabulary]
    rows = sorted(model.score(documents(spark, enumerate(texts))).collect())
    forward_score, reversed_score, empty_score, *word_scores = (
        row.score for row in rows
    )
    assert forward_score > -2 and reversed_score < -8

    def end_probability(word):
        tokens = Tokens.of(model.units.of(pa.array([word])), np.array([1]), context=1)
        return math.exp(
            log_probabilities(model.weights, model.units.groups, tokens)[-1]
        )

    first_token_probs = [
        10**score / end_probability(word)
        for word, score in zip(vocabulary, word_scores, strict=True)
    ]
    assert 10**empty_score + sum(first_token_probs) == pytest.approx(1, abs=1e-4)


@pytest.fixture
def small_model():
    """Return the groups and random weights of a model with nine units in three groups."""
    rng = np.random.default_rng(0)
    groups = Groups.by_frequency(rng.dirichlet(np.ones(9)), 3)
    return groups, {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(groups, 2, 3, 0).items()
    }


def test_unit_probabilities_sum_to_one_for_every_context(small_model):
    groups, weights = small_model
    tokens = Tokens.of(
        np.indices((9, 9, 9)).reshape(3, -1).T.ravel(), np.full(9**3, 3), context=2
    )
    third_word_log_probs = log_probabilities(weights, groups, tokens)[2::4]
    np.testing.assert_allclose(
        np.exp(third_word_log_probs).reshape(-1, 9).sum(axis=1), 1, 1e-5
    )


def test_gradients_match_finite_differences(small_model):
    rng, (_, weights) = np.random.default_rng(0), small_model
    histories = list(rng.integers(0, 9, (2, 20)))
    loss_mask = rng.integers(0, 2, (4, 5))
    targets = np.stack(
        [rng.integers(9, 12, (4, 1)).repeat(5, axis=1), rng.integers(0, 9, (4, 5))],
        axis=2,
    )
    noise = np.stack([rng.integers(9, 12, (4, 3)), rng.integers(0, 9, (4, 3))], axis=2)

    def compute_loss(params):
        predictions = sum(
            params["position"][lag] * params["context"][histories[lag]]
            for lag in range(2)
        )
        logits = (
            predictions @ params["target"][:, :-1].T
            + params["target"][:, -1]
            - np.log(3)
        ).reshape(4, 5, -1)
        target_loss = np.logaddexp(0, -np.take_along_axis(logits, targets, axis=2)).sum(
            axis=2
        )
        noise_loss = np.logaddexp(
            0, np.take_along_axis(logits, noise.reshape(4, 1, -1), axis=2)
        ).sum(axis=2)
        return ((target_loss + noise_loss) * loss_mask).sum()

    gradients = contrastive_gradients(weights, histories, targets, noise, loss_mask)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss(weights | {name: weights[name] + delta})
            - compute_loss(weights | {name: weights[name] - delta})
        ) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_fits_and_scores_empty_input(spark, no_docs):
    model = fit_language_model(no_docs)
    assert model.score(no_docs).isEmpty()
    assert model.score(documents(spark, [(1, "new")])).first()[1:] == pytest.approx(
        (2, 0, 0, 0, math.log10(0.25), 2)
    )
