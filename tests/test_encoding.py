"""Test ID sequences, embedding tables and pooled features against brute-force results."""

from collections import Counter

import numpy as np
import pytest
from plaudit.plans import training_data, vectors
from tests.support import to_tuples


def expected_word_ids(reviews):
    counts = Counter(word for review in reviews for word in review.split())
    return {
        word: rank
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word)), start=1
        )
    }


def assert_encoded(rows, corpus):
    reviews = {review_id: review for review_id, review, *_ in corpus}
    word_ids = expected_word_ids(reviews[row.review_id] for row in rows)
    for row in rows:
        assert (
            row.ids
            == (
                [0] * 1000 + [word_ids[word] for word in reviews[row.review_id].split()]
            )[-1000:]
        )
        assert row.label == [float(stars == row.stars) for stars in range(1, 6)]
    return word_ids


def test_training_set(spark, odd_dir, odd_corpus, tmp_path):
    rows = training_data.training_set(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(row.review_id for row in rows) == sorted(
        row[0] for row in odd_corpus if row[3] in range(1, 6)
    )
    word_ids = assert_encoded(rows, odd_corpus)
    for vocabulary_df in (
        spark.table("training_vocabulary"),
        spark.read.parquet(str(tmp_path / "vocabulary")),
    ):
        assert dict(to_tuples(vocabulary_df.select("word", "word_id"))) == word_ids


def test_sampled_training_set_builds_vocabulary_from_sample(spark, odd_dir, odd_corpus):
    sizes = {"train": 100, "validation": 4, "test": 2}
    rows = training_data.sampled_training_set(
        spark, odd_dir, {"small": sizes}
    ).collect()
    assert 40 < len(rows) < 120
    assert_encoded(rows, odd_corpus)
    counts = Counter(row.split for row in rows)
    assert Counter(row.split for row in rows if row.kept) == {
        name: min(sizes[name], counts[name]) for name in counts
    }


def test_embedding_table(spark, odd_dir, odd_corpus, odd_vectors):
    rows = vectors.embedding_table(spark, odd_dir).collect()
    word_ids = expected_word_ids(
        review for _, review, _, stars in odd_corpus if stars in range(1, 6)
    )
    assert {row.word: row.word_id for row in rows} == {None: 0, **word_ids}
    assert all(row.pretrained == (row.word in odd_vectors) for row in rows)
    assert all(
        row.vector == odd_vectors[row.word].tolist() for row in rows if row.pretrained
    )

    random_init = np.array([row.vector for row in rows if not row.pretrained])
    assert random_init.shape[1] == 100 and len(np.unique(random_init, axis=0)) == len(
        random_init
    )
    assert np.abs(random_init).max() <= 0.25
    assert random_init.mean() == pytest.approx(
        0, abs=0.005
    ) and random_init.std() == pytest.approx(0.5 / 12**0.5, abs=0.005)
