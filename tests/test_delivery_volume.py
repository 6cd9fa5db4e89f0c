"""Tests that most stored text is not shuffled, even when no table is small enough to broadcast."""

import json

import numpy as np
import pytest

from plaudit import deliveries, open_tables
from plaudit.sources.dump import FIELDS
from plaudit.sources.stored import StoredTable
from plaudit.sources.tables import SCHEMAS
from plaudit.warehouse import StoredRecords
from tests.support import assert_same_rows, make_dataframe, moved_bytes, write_tables

COUNT, LENGTH = 1000, 2000
# Use random synthetic text so that compression cannot hide a large shuffle.
REVIEWS = [
    (n, "u", "b", "2016-01", 5, np.random.default_rng(n).bytes(LENGTH // 2).hex())
    for n in range(COUNT)
]


@pytest.fixture
def dataset(spark, tmp_path, no_broadcasts):
    user_tables = {
        "users": [("u", "Ann", None)],
        "name_lines": [(1, "a.txt", "Ann,F,5")],
    }
    business_tables = {"businesses": [("b", "AZ")], "country_states": [("AZ", "USA")]}
    return open_tables(
        spark,
        write_tables(
            tmp_path / "tables", reviews=REVIEWS, **user_tables, **business_tables
        ),
    )


def test_read_after_upsert_shuffles_few_stored_rows(spark, dataset, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), ["review_id"])
    updated_reviews = [(*review[:5], "edited") for review in REVIEWS[:40]]
    table.replace(dataset.raw("reviews"))
    table.add(make_dataframe(spark, SCHEMAS["reviews"], updated_reviews), "edits")
    with moved_bytes(spark) as byte_counts:
        assert_same_rows(table.read(), updated_reviews + REVIEWS[40:])
    assert byte_counts["shuffled"] < COUNT * LENGTH / 4


def test_initial_load_shuffles_only_duplicate_reviews(spark, dataset, tmp_path):
    null_id_reviews = [(None, *review[1:]) for review in REVIEWS[:2]]
    reviews = dataset.raw("reviews").union(
        make_dataframe(spark, SCHEMAS["reviews"], REVIEWS[:20] + null_id_reviews * 2)
    )
    records = StoredRecords(spark, str(tmp_path / "records"), review=FIELDS["review"])
    with moved_bytes(spark) as byte_counts:
        records.start_from(dataset.replacing(reviews=reviews))
    assert_same_rows(records.tables["review"].read(), REVIEWS + null_id_reviews)
    assert byte_counts["shuffled"] < COUNT * LENGTH / 4


def test_corpus_update_shuffles_few_unchanged_texts(spark, dataset, tmp_path):
    corpus = [(review[0], review[5], 0, 5) for review in REVIEWS]
    table = StoredTable(spark, str(tmp_path / "corpus"), ["review_id"])
    table.replace(
        make_dataframe(
            spark, "review_id bigint, review string, gender int, stars bigint", corpus
        )
    )
    line = json.dumps(
        {
            "review_id": 0,
            "user_id": "u",
            "business_id": "b",
            "stars": 1,
            "text": "Edited!",
        }
    )
    delivery = deliveries.Delivery.of(
        make_dataframe(spark, SCHEMAS["dump_lines"], [(1, "review", line)])
    )
    with moved_bytes(spark) as byte_counts:
        deliveries.update_corpus(table, delivery, dataset)
    assert_same_rows(table.read(), [(0, "edited", 0, 1), *corpus[1:]])
    assert byte_counts["shuffled"] < COUNT * LENGTH / 4
