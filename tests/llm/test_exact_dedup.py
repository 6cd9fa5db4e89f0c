"""Test exact deduplication against reference SQL, and the error bounds of its frequent-items summary."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.llm import exact_dedup, jobs
from plaudit.llm.exact_dedup import (
    EXACT_GROUPS_SQL,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_frequent_items,
)
from tests.llm.corpus import EDGE_CASE_ROWS, query_duckdb, documents, random_text
from tests.support import (
    assert_same_rows,
    make_dataframe,
    physical_plan,
    shuffled_rows,
    to_tuples,
)


def test_job_matches_reference_sql_without_python_udfs(spark, data_dir):
    groups = jobs.exact_duplicate_groups(spark, data_dir)
    assert_same_rows(
        groups,
        query_duckdb(
            EXACT_GROUPS_SQL, spark.read.parquet(f"{data_dir}/documents.parquet")
        ),
    )
    assert not any(
        keyword in physical_plan(groups) for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("counters", [1, None])
def test_edge_cases_match_reference_sql_regardless_of_heavy_hitters(odd_docs, counters):
    assert_same_rows(
        find_exact_duplicate_groups(odd_docs, counters).drop("text_hash"),
        query_duckdb(EXACT_GROUPS_SQL, odd_docs),
    )


def test_heavy_hitter_text_is_not_shuffled(spark, no_broadcasts):
    docs = documents(
        spark,
        [(n, "common  text" if n % 3 == 0 else f"text {n // 3}") for n in range(3000)],
    )
    groups = find_exact_duplicate_groups(docs, counters=8).drop("text_hash")
    assert_same_rows(groups, query_duckdb(EXACT_GROUPS_SQL, docs))
    assert shuffled_rows(groups) == 2000
    deduplicated_df = drop_exact_duplicates(docs, counters=8)
    assert len(deduplicated_df.collect()) == 1001
    assert shuffled_rows(deduplicated_df) == 2001 + 1000


def test_frequent_items_error_bounds_hold_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_COUNTER", 10)
    items = np.random.default_rng(0).zipf(1.4, 5000).tolist()
    summary = dict(
        to_tuples(
            find_frequent_items(
                make_dataframe(spark, "n bigint", zip(items)), F.col("n"), counters=20
            )
        )
    )
    assert len(summary) <= 20
    assert all(
        count - 5000 / 21 <= summary.get(item, 0) <= count
        for item, count in Counter(items).items()
    )


@pytest.mark.parametrize("counters", [1, None])
def test_keeps_one_row_per_text_and_preserves_columns(
    odd_docs, no_broadcasts, counters
):
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (2, 6) and row[:2] != (None, random_text(11, 70))
    }
    assert_same_rows(
        drop_exact_duplicates(odd_docs, counters),
        [(*row, *odd_docs.columns[4:]) for row in expected],
    )


def test_empty_input(no_docs):
    assert find_exact_duplicate_groups(no_docs).isEmpty()
