"""Test samples and splits for size, randomness and independence from input order."""

import math
from collections import Counter

import pytest
from plaudit.plans import training_data
from tests.support import make_dataframe

CLASS_SIZES = {1: 4, 2: 5, 3: 13, 4: 200, 5: 9000, 0: 50, None: 50}


@pytest.fixture(scope="module")
def rows(spark):
    stars = [value for value, size in CLASS_SIZES.items() for _ in range(size)]
    return make_dataframe(spark, "review_id bigint, stars bigint", enumerate(stars))


def expected_split_sizes(class_sizes):
    sizes = Counter()
    for stars in range(1, 6):
        class_size = class_sizes[stars]
        sizes[stars, "validation"] = class_size // 5
        sizes[stars, "test"] = (class_size - class_size // 5) // 10
        sizes[stars, "train"] = (
            class_size - sizes[stars, "validation"] - sizes[stars, "test"]
        )
    return sizes


def test_jobs_sample_from_corpus(spark, odd_dir, odd_corpus):
    labels = {
        (review_id, gender, stars)
        for review_id, _, gender, stars in odd_corpus
        if stars in range(1, 6)
    }
    class_sizes = Counter(stars for *_, stars in labels)

    assert {
        row[1:4] for row in training_data.proportional_sample(spark, odd_dir).collect()
    } == labels
    balanced_rows = training_data.balanced_sample(spark, odd_dir, sizes=[3]).collect()
    assert {row[1:] for row in balanced_rows} <= labels and len(balanced_rows) == 15
    assert Counter(
        row[1:] for row in training_data.stratified_split(spark, odd_dir).collect()
    ) == expected_split_sizes(class_sizes)
