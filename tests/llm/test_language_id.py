"""Test the string kernel against a set-based n-gram reference, and language identification on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm import jobs
from plaudit.llm.language_id import KernelSettings, Landmarks, fit_language_identifier
from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_fold, random_text
from tests.support import to_tuples


@pytest.mark.parametrize("order", [1, 4, 6])
def test_kernel_matches_normalised_ngram_overlap(order):
    def extract_ngrams(text):
        data = b"" if text is None else f" {text.lower()} ".encode()
        return {
            data[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(data) - n + 1)
        }

    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        random_text(seed, seed) for seed in range(100)
    ]
    passages = ["Word", "été 中文", *(random_text(seed, 3000) for seed in range(9))]
    landmarks = Landmarks.of(pa.array(passages), order)
    ngram_sets = list(map(extract_ngrams, passages))
    expected = [
        [len(a & b) / (max(len(a), 1) * len(b)) ** 0.5 for b in ngram_sets]
        for a in map(extract_ngrams, texts)
    ]
    np.testing.assert_allclose(landmarks.kernel(pa.array(texts)), expected, 1e-9)

    coefficients = np.random.default_rng(0).normal(size=(len(passages), 3))
    scores = landmarks.spectrum.product(
        pa.array(texts), landmarks.folded(coefficients).__getitem__, 3
    )
    np.testing.assert_allclose(scores, expected @ coefficients, 0, 1e-4)


def test_held_out_accuracy(spark, data_dir, stored_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in stored_documents}
    rows = jobs.document_languages(spark, data_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (n, in_fold(n, 5, 0)) for n in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_edge_case_rows(odd_docs):
    predictions = fit_language_identifier(odd_docs).predict(odd_docs)
    assert predictions.columns == [*odd_docs.columns, "lang_pred"]
    rows = predictions.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (-5, 0),
    }
    assert all(row.lang_pred in (row.lang, "und") for row in rows if row.lang)


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    model = fit_language_identifier(no_docs)
    assert to_tuples(
        model.predict(documents(spark, [(1, "text")])).select("lang_pred", "score")
    ) == [("und", 0.0)]


def test_rejects_more_languages_than_landmarks(odd_docs):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_identifier(odd_docs, KernelSettings(landmarks=2))
