"""Tests that models produce the same scores after being saved and reloaded."""

import pytest

from plaudit.llm.language_id import LanguageIdentifier, fit_language_identifier
from plaudit.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    fit_language_model,
)
from plaudit.llm.quality_classifier import (
    QualityModel,
    extract_features,
    fit_quality_model,
)
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def test_language_model_round_trip(spark, odd_docs, folder):
    model = fit_language_model(
        odd_docs, LanguageModelSettings(context=2, word_units=8, resident_words=3)
    )
    model.save(spark, folder)
    assert_same_rows(
        LanguageModel.load(spark, folder).score(odd_docs), model.score(odd_docs)
    )


def test_language_identifier_round_trip(spark, odd_docs, folder):
    model = fit_language_identifier(odd_docs)
    model.save(spark, folder)
    assert_same_rows(
        LanguageIdentifier.load(spark, folder).predict(odd_docs),
        model.predict(odd_docs),
    )


def test_quality_model_round_trip(spark, odd_docs, folder):
    labels = make_dataframe(
        spark,
        "doc_id bigint, quality int",
        [(1, 0), (2, 0), (3, 0), (9, 0), (4, 1), (8, 1), (11, 1)],
    )
    model = fit_quality_model(extract_features(odd_docs), labels)
    model.save(spark, folder)
    scored = model.score(odd_docs).collect()
    assert len({row.score for row in scored}) > 1
    assert_same_rows(QualityModel.load(spark, folder).score(odd_docs), scored)


def test_rejects_missing_model_wrong_model_type_and_overwrite(spark, folder):
    with pytest.raises(FileNotFoundError):
        LanguageIdentifier.load(spark, folder)
    untrained_model = LanguageIdentifier([])
    untrained_model.save(spark, folder)
    assert LanguageIdentifier.load(spark, folder) == untrained_model
    with pytest.raises(ValueError, match="no quality model"):
        QualityModel.load(spark, folder)
    with pytest.raises(FileExistsError):
        untrained_model.save(spark, folder)
