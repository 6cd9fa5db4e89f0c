"""Test sketch-based estimates against exact counts."""

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plaudit.operators.sketches import frequent_words
from plaudit.plans import estimates
from plaudit.sources.tables import read_table
from tests.support import run_expected_sql, to_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users(spark, folder):
    user_ids = defaultdict(list)
    for post in (
        run_expected_sql("all_posts", folder)
        .select(["country", "day", "user_id"])
        .drop_null()
        .to_pylist()
    ):
        for period in (f"{post['day']:%Y-%m}", f"{post['day']:%Y}", "all"):
            user_ids[post["country"], period].append(post["user_id"])
    actual = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_active_users(spark, folder))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in user_ids.items()
    }


def test_approx_word_count_quantiles(spark, folder):
    lengths = defaultdict(list)
    posts = (
        run_expected_sql("all_posts", folder)
        .select(["source", "gender", "word_count"])
        .drop_null()
    )
    for source, gender, count in to_tuples(posts):
        lengths[source, gender].append(count)
    rows = to_tuples(estimates.approx_word_count_quantiles(spark, folder))
    assert len(rows) == 5 * len(lengths)
    for source, gender, percentile, posts, word_count in rows:
        sorted_lengths = sorted(lengths[source, gender])
        ranks = [
            rank
            for rank, count in enumerate(sorted_lengths, start=1)
            if count == word_count
        ]
        assert posts == len(sorted_lengths)
        assert (
            min(abs(rank - posts * percentile / 100) for rank in ranks)
            <= 1 + posts / 5000
        )


def assert_frequent_word_bounds(rows, counts):
    total = counts.total()
    assert {row.total_words for row in rows} == {total}
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        row.word for row in rows
    }
    for row in rows:
        assert counts[row.word] >= total / 2000
        assert abs(row.occurrences - counts[row.word]) <= total / 4000


def test_approx_frequent_words(spark, folder):
    normalised = dict(
        to_tuples(run_expected_sql("text_words", folder).select(["text", "normalised"]))
    )
    rows = estimates.approx_frequent_words(spark, folder).collect()
    for source in ("reviews", "tips"):
        texts = to_tuples(read_table(spark, folder, source).select("text").dropna())
        counts = Counter(word for [text] in texts for word in normalised[text].split())
        assert_frequent_word_bounds(
            [row for row in rows if row.source == source], counts
        )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id % 1000 == 0, "edge")
        .when(row_id % 2100 == 1, "rare")
        .when(row_id % 3 == 0, "hot")
    )
    df = spark.range(300_000, numPartitions=4).select(
        word.otherwise(row_id.cast("string")).alias("text")
    )
    assert_frequent_word_bounds(
        frequent_words(df, []).collect(), Counter(df.toArrow()["text"].to_pylist())
    )


def test_approx_vocabulary_size(spark, folder):
    reviews_by_country = defaultdict(list)
    for country, _, review, *_ in to_tuples(
        run_expected_sql("labelled_corpus_by_country", folder)
    ):
        reviews_by_country[country].append(review.split())
    rows = to_tuples(estimates.approx_vocabulary_size(spark, folder))
    assert len(rows) == len(reviews_by_country)
    for country, review_count, total_words, distinct_words, distinct_pairs in rows:
        texts = reviews_by_country[country]
        assert (review_count, total_words) == (len(texts), sum(map(len, texts)))
        assert distinct_words == pytest.approx(
            len({word for text in texts for word in text}), rel=0.03
        )
        assert distinct_pairs == pytest.approx(
            len({p for text in texts for p in itertools.pairwise(text)}), rel=0.03
        )
