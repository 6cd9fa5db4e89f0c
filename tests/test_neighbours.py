"""Test nearest-neighbour word search against brute-force pairwise comparison."""

import numpy as np
import pytest

from plaudit.operators.neighbours import (
    find_approximate_nearest_words,
    find_nearest_words,
)
from plaudit.plans import vectors
from tests.support import run_expected_sql, make_dataframe, to_tuples

SCHEMA = "word string, vector array<float>"


def brute_force_neighbours(rows, k=10):
    rows = sorted(row for row in rows if any(row[1]))
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = {}
    for i, cosines in enumerate((matrix @ matrix.T).round(12)):
        top_k = [j for j in np.argsort(-cosines, kind="stable")[: k + 1] if j != i][:k]
        neighbours |= {
            (rows[i][0], rows[j][0]): (rank, cosines[j])
            for rank, j in enumerate(top_k, 1)
        }
    return neighbours


def assert_exact_neighbours(actual, expected):
    actual = {
        (word, neighbour): (rank, cosine)
        for word, neighbour, rank, cosine in to_tuples(actual)
    }
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[pair] for pair in expected], list(expected.values()), 0, 1e-9
    )


def assert_approx_neighbours(actual, expected):
    actual = to_tuples(actual)
    hits = [
        (cosine, expected[word, other][1])
        for word, other, _, cosine in actual
        if (word, other) in expected
    ]
    assert len({row[:2] for row in actual}) == len(actual) <= len(expected)
    assert len(hits) >= 0.88 * len(expected)
    np.testing.assert_allclose(*zip(*hits), 0, 1e-9)


@pytest.fixture(scope="module")
def unclustered():
    """Return random vectors, a third of them identical, plus one zero vector."""
    matrix = np.random.default_rng(0).normal(size=(1200, 24))
    matrix[::3] = matrix[0]
    return [
        ("zero", [0.0] * 24),
        *((f"w{i}", vector.tolist()) for i, vector in enumerate(matrix)),
    ]


def test_exact_search_breaks_ties_by_word(spark, unclustered):
    assert_exact_neighbours(
        find_nearest_words(make_dataframe(spark, SCHEMA, unclustered)),
        brute_force_neighbours(unclustered),
    )


def test_approximate_search_adapts_to_unclustered_vectors(spark, unclustered):
    assert_approx_neighbours(
        find_approximate_nearest_words(make_dataframe(spark, SCHEMA, unclustered)),
        brute_force_neighbours(unclustered),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_approximate_search_with_fewer_than_k_words(spark, unclustered, count):
    assert find_approximate_nearest_words(
        make_dataframe(spark, SCHEMA, unclustered[: count + 1])
    ).count() == count * (count - 1)


def test_similarity_jobs_search_corpus_vocabulary(spark, data_dir):
    expected = brute_force_neighbours(
        to_tuples(
            run_expected_sql("export_word_vectors", data_dir).select(["word", "vector"])
        )
    )
    assert_exact_neighbours(vectors.similar_words(spark, data_dir), expected)
    assert_approx_neighbours(vectors.approx_similar_words(spark, data_dir), expected)
