"""Tests for source mixing, checked against a reference that fully sorts each source."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plaudit.llm import jobs, mixing
from plaudit.llm.mixing import (
    MixSettings,
    cyclic_weights,
    build_mix_report,
    mix_sources,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_same_rows, make_dataframe, settings, to_tuples


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * size_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(report, rows):
    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in report], expected)
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1


def test_job_meets_source_targets(spark, data_dir, stored_documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in stored_documents]
    assert_near_targets(jobs.source_mix(spark, data_dir).collect(), rows)


def test_handles_edge_case_rows_and_exhausted_sources(odd_docs, no_broadcasts):
    weights = cyclic_weights(odd_docs, (1, 2, 3))
    report = build_mix_report(odd_docs, weights).collect()
    assert_near_targets(
        report, [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_ROWS]
    )
    mixed = mix_sources(odd_docs, weights)
    assert mixed.columns == odd_docs.columns
    expected = [(row.doc_id, row.size) for row in report for _ in range(row.copies)]
    assert_same_rows(
        [(row.doc_id, len(split_words(row.text))) for row in mixed.collect()], expected
    )


def test_selects_lowest_sampling_keys_and_favours_high_quality(spark):
    docs = documents(
        spark,
        [
            (n, "word " * (1 + n % 7), "en", "web" if n % 10 else "unlisted")
            for n in range(6000)
        ],
    )
    quality = F.when(F.col("doc_id") % 2 == 1, 4).otherwise(1)
    options = MixSettings(share=0.1)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        weights = make_dataframe(spark, "source string, weight double", [("web", 1.0)])
        report = build_mix_report(
            docs.repartition(5), weights, quality, options
        ).collect()

    budget = 0.1 * sum(row.size for row in report)
    expected_ids = set()
    for row in (
        docs.filter("source = 'web'")
        .select("doc_id", *mixing._sampling_columns(quality, options))
        .sort("key")
        .collect()
    ):
        if row.size / 2 > budget:
            break
        budget -= row.size
        expected_ids.add(row.doc_id)
    assert {row.doc_id for row in report if row.copies} == expected_ids
    assert 0.77 < sum(doc_id % 2 for doc_id in expected_ids) / len(expected_ids) < 0.87


def test_sources_are_ranked_across_partitions(spark):
    names = [
        f"{letter}{number}" for letter in "aZé～\U0001f600" for number in range(20)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = cyclic_weights(
            documents(spark, [(0, "", "en", name) for name in [None, *names]]),
            (1, 2, 3),
        )
    assert dict(to_tuples(weights)) == {
        name: 1 + rank % 3 for rank, name in enumerate([*sorted(names), None])
    }


def test_handles_empty_input(no_docs):
    assert build_mix_report(no_docs, cyclic_weights(no_docs, (1,))).isEmpty()
