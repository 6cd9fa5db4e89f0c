"""Tests for quality rules: text counts checked against reference SQL, and per-group thresholds."""

import random

from plaudit.llm import jobs
from plaudit.llm.quality_rules import (
    TEXT_COUNTS_SQL,
    filter_by_rules,
    evaluate_rules,
    compute_text_counts,
)
from tests.llm.corpus import query_duckdb, documents, random_text
from tests.support import assert_same_rows, to_tuples


def test_job_matches_reference_sql_and_agrees_with_labels(
    spark, data_dir, stored_labels
):
    rows = jobs.quality_rule_verdicts(spark, data_dir).collect()
    expected = query_duckdb(
        TEXT_COUNTS_SQL, spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)
    for label in (0, 1):
        verdicts = [
            row.kept
            for row in rows
            if not row.base_failed and stored_labels.get(row.doc_id) == label
        ]
        assert verdicts.count(bool(label)) >= 0.98 * len(verdicts) > 0


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(0)
    docs = documents(
        spark, [(n, "".join(rng.choices("ab  \n", k=n))) for n in range(150)]
    )
    assert_same_rows(
        compute_text_counts(docs, "doc_id"),
        [row[:6] for row in query_duckdb(TEXT_COUNTS_SQL, docs)],
    )


def test_thresholds_adapt_to_each_group(spark):
    def make_symbol_text(seed):
        return random_text(seed, 80).replace(" ", "> ")

    rows = [(n, random_text(n, 80), "en", "news") for n in range(200)]
    rows += [(n, make_symbol_text(n), "en", "code") for n in range(200, 255)]
    rows += [(n, make_symbol_text(n), "de", f"site {n}") for n in range(300, 355)]
    rows += [
        (1000, make_symbol_text(0), "en", "news"),
        (1001, make_symbol_text(0), "en", "code"),
        (1002, make_symbol_text(0), "en", "tiny"),
    ]
    rejected = (
        evaluate_rules(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "broken_rules")
    )
    assert_same_rows(rejected, [(1000, ["symbols"]), (1002, ["symbols"])])


def test_handles_edge_case_rows(odd_docs, no_broadcasts):
    verdicts = to_tuples(evaluate_rules(odd_docs))
    assert_same_rows(
        [row[:7] for row in verdicts], query_duckdb(TEXT_COUNTS_SQL, odd_docs)
    )
    assert all(base_failed != kept for *_, base_failed, kept, _ in verdicts)
    assert_same_rows(
        filter_by_rules(odd_docs),
        odd_docs.filter("doc_id IS NULL OR doc_id IN (8, 11)"),
    )


def test_handles_empty_input_or_only_short_documents(spark, no_docs):
    assert evaluate_rules(no_docs).isEmpty()
    assert to_tuples(evaluate_rules(documents(spark, [(1, "too short")]))) == [
        (1, 2, 8, 0, 0, 0, True, False, [])
    ]
