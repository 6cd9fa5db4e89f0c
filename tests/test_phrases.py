"""Test phrase detection and merging against brute-force implementations."""

import itertools
from collections import Counter

from plaudit.operators import phrases
from plaudit.plans.phrases import multi_pass_phrases
from tests.support import (
    assert_same_rows,
    run_expected_sql,
    make_dataframe,
    physical_plan,
    to_tuples,
)


def find(texts):
    unigrams = Counter(word for text in texts for word in text)
    bigrams = Counter(pair for text in texts for pair in itertools.pairwise(text))
    vocab_size = len(unigrams) + len(bigrams)
    return {
        (a, b)
        for (a, b), count in bigrams.items()
        if (count - 5) * vocab_size > 10 * unigrams[a] * unigrams[b]
    }


def merge(tokens, bigrams):
    merged, position = [], 0
    while position < len(tokens):
        width = 2 if tuple(tokens[position : position + 2]) in bigrams else 1
        merged.append("_".join(tokens[position : position + width]))
        position += width
    return merged


def test_merge_phrases_matches_brute_force_on_all_short_texts(spark):
    bigrams = {("a", "b"), ("b", "é$1"), ("a", "a")}
    texts = [
        text
        for length in range(7)
        for text in itertools.product(["a", "b", "é$1"], repeat=length)
    ]
    documents_df = make_dataframe(
        spark, "review_id bigint, review string", enumerate(map(" ".join, texts))
    )
    merged_df = phrases.merge_phrases(
        documents_df,
        make_dataframe(spark, "first_word string, second_word string", bigrams),
    )
    expected = [
        (i, " ".join(merge(text, bigrams)), len(text) - len(merge(text, bigrams)))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(merged_df, expected)


def test_broadcast_merge_avoids_shuffle_and_matches_join_fallback(
    spark, no_broadcasts, monkeypatch
):
    texts = [
        " ".join(text) for text in itertools.product(["a", "b", "é", ""], repeat=5)
    ] + [None, ""]
    documents_df = make_dataframe(
        spark, "review_id bigint, review string", enumerate(texts)
    )
    phrases_df = make_dataframe(
        spark, "first_word string, second_word string", ["ab", "bé", "aa"]
    )
    merged_df = phrases.merge_phrases(documents_df, phrases_df)
    assert "Exchange" not in physical_plan(merged_df)
    unmerged_rows = [
        (i, text, None if text is None else 0) for i, text in enumerate(texts)
    ]
    assert_same_rows(
        phrases.merge_phrases(documents_df, phrases_df.limit(0)), unmerged_rows
    )
    monkeypatch.setattr(phrases, "BROADCAST_PHRASES", 2)
    assert_same_rows(merged_df, phrases.merge_phrases(documents_df, phrases_df))


def test_merge_phrases_handles_very_long_text(spark):
    df = make_dataframe(
        spark, "review_id bigint, review string", [(1, " ".join(["a b c"] * 200_000))]
    )
    [row] = phrases.merge_phrases(
        df, make_dataframe(spark, "first_word string, second_word string", ["ab"])
    ).collect()
    assert (row.merged, row.merges) == (" ".join(["a_b c"] * 200_000), 200_000)


def test_threshold_is_exact_when_count_product_overflows(spark):
    large_count = 4 * 10**9
    pairs = [("a", "b", 4 * 10**9 + 5), ("b", "a", 4 * 10**9 + 6)]
    scored_df = phrases.score_pairs(
        make_dataframe(
            spark, "first_word string, second_word string, pair_count bigint", pairs
        ),
        make_dataframe(
            spark, "word string, count bigint", [("a", large_count), ("b", large_count)]
        ),
        threshold=1e-9,
    )
    assert to_tuples(scored_df.select("first_word", "second_word")) == [("b", "a")]


def test_multi_pass_phrases(spark, data_dir):
    texts = [
        review.split()
        for review in run_expected_sql("labelled_corpus", data_dir)[
            "review"
        ].to_pylist()
    ]
    for _ in range(3):
        bigrams = find(texts)
        texts = [merge(text, bigrams) for text in texts]
    counts = Counter(token for text in texts for token in text if "_" in token)
    assert max(token.count("_") for token in counts) > 3
    expected = [(token, token.count("_") + 1, count) for token, count in counts.items()]
    assert_same_rows(multi_pass_phrases(spark, data_dir), expected)


def test_texts_without_phrases_are_unchanged(spark):
    rows = [(1, "too rare"), (2, "")]
    assert_same_rows(
        phrases.rewrite_with_phrases(
            make_dataframe(spark, "review_id bigint, review string", rows), 3
        ),
        rows,
    )
