"""Tests that trained word vectors are similar for words that occur in similar contexts."""

import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from plaudit.plans import vectors
from tests.support import run_expected_sql, settings
from tests.test_neighbours import assert_approx_neighbours, brute_force_neighbours


@pytest.fixture(scope="module")
def learned(spark, data_dir):
    return vectors.train_word_vectors(spark, data_dir).collect()


def cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, np.nan)
    return similarities


def assert_learned(rows, documents):
    word_counts = Counter(word for tokens in documents for word in tokens)
    assert {row[0]: row.occurrences for row in rows} == {
        word: count for word, count in word_counts.items() if count >= 5
    }
    embeddings = {row[0]: row.vector for row in rows}
    matrix = np.array(list(embeddings.values()))
    assert (
        matrix.shape[1] == 300
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )

    word_ids = {word: rank for rank, (word, _) in enumerate(word_counts.most_common())}
    cooccurrences = np.zeros((200, len(word_ids)))
    for tokens in documents:
        for i, word in enumerate(tokens):
            if word_ids[word] < 200:
                for context_word in tokens[max(0, i - 5) : i] + tokens[i + 1 : i + 6]:
                    cooccurrences[word_ids[word], word_ids[context_word]] += 1
    nearest_by_context = np.nanargmax(cosine_similarities(cooccurrences), axis=1)
    similarities = cosine_similarities(
        np.array([embeddings[word] for word in list(word_ids)[:200]])
    )
    assert (
        np.mean(
            similarities[np.arange(200), nearest_by_context]
            > np.nanmedian(similarities, axis=1)
        )
        >= 0.85
    )


def test_word_vectors(data_dir, learned):
    documents = [
        review.split()
        for review in run_expected_sql("labelled_corpus", data_dir)[
            "review"
        ].to_pylist()
    ]
    assert_learned(learned, documents)


def test_phrase_vectors(spark, data_dir):
    rows = vectors.train_phrase_vectors(spark, data_dir).collect()
    assert_learned(
        rows,
        [
            merged.split()
            for merged in run_expected_sql("merge_phrases", data_dir)[
                "merged"
            ].to_pylist()
        ],
    )
    assert all(row.is_phrase == ("_" in row.token) for row in rows)


def test_learned_neighbours_approximate_brute_force_and_share_sentiment(
    spark, data_dir, learned
):
    neighbour_rows = vectors.learned_similar_words(spark, data_dir).collect()
    assert_approx_neighbours(
        neighbour_rows,
        brute_force_neighbours((row.word, row.vector) for row in learned),
    )
    superb_neighbours = {
        row.neighbour for row in neighbour_rows if row.word == "superb"
    }
    assert superb_neighbours & {"excellent", "incredible"} and not superb_neighbours & {
        "awful",
        "dreadful",
    }
