"""Fixed-width features of normalised texts, pooled from word vectors. Words without a vector are skipped."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.operators.encoding import MAX_LENGTH
from plaudit.operators.lexicon import WordUses
from plaudit.operators.word_vectors import WordVectors
from plaudit.runtime.batches import to_sequences

WINDOW_SIZE = 5

# Takes an embedding matrix and the row indices of one text's words.
PoolingFunction = Callable[[np.ndarray, np.ndarray], tuple]


def add_document_vectors(
    documents: DataFrame, vectors: DataFrame, dimensions: int, text: str = "review"
) -> DataFrame:
    """Add `matched_words` and the pooled `mean_vector` and `max_vector`. Both vectors are null if no word matches."""
    schema = "matched_words int, mean_vector array<double>, max_vector array<double>"
    return WordVectors.of(vectors, dimensions).apply(
        documents, text, partial(_pool_texts, _mean_and_max_pool), schema
    )


def add_window_features(
    documents: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    text: str = "review",
    window: int = WINDOW_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Add `window_count` and `features`, the per-dimension maximum of the rolling mean over `window` vectors.

    As in the training sets, sequences are truncated to their last `max_length` words and left-padded with
    zeros if too short.
    """
    pool = partial(
        _pool_texts, partial(_max_window_mean, window=window, max_length=max_length)
    )
    return WordVectors.of(vectors, dimensions).apply(
        documents, text, pool, "window_count int, features array<double>"
    )


def _pool_texts(
    pool: PoolingFunction, uses: WordUses, known: np.ndarray, matrix: np.ndarray
) -> list[pa.Array]:
    pooled = (pool(matrix, rows) for rows in to_sequences(uses.by_text(known)))
    return [pa.array(column) for column in zip(*pooled, strict=True)]


def _mean_and_max_pool(matrix: np.ndarray, rows: np.ndarray) -> tuple:
    if not len(rows):
        return 0, None, None
    distinct_rows, counts = np.unique(rows, return_counts=True)
    vectors = matrix[distinct_rows].astype(np.float64)
    return len(rows), counts @ vectors / len(rows), vectors.max(axis=0)


def _max_window_mean(
    matrix: np.ndarray, rows: np.ndarray, window: int, max_length: int
) -> tuple:
    rows = rows[-max_length:]
    sequence = np.zeros((max(len(rows), window), matrix.shape[1]))
    sequence[len(sequence) - len(rows) :] = matrix[rows]
    num_windows = len(sequence) - window + 1
    return (
        num_windows,
        sum(sequence[offset : offset + num_windows] for offset in range(window)).max(
            axis=0
        )
        / window,
    )
