"""Tests for the corpus pipeline, checking each stage's output against its input."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plaudit.llm.jaccard_join import JoinSettings
from plaudit.runtime.scratch import materialise
from tests.llm.test_jaccard_join import brute_force_jaccard_join


def test_each_stage_produces_expected_output(
    spark, data_dir, stored_documents, stored_labels
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    filtered, exact_deduped, near_deduped, mixed, chunks = results
    originals = {row["doc_id"]: row for row in stored_documents}
    assert all(
        row.asDict() == originals[row.doc_id] for rows in results[:-1] for row in rows
    )

    label_counts = Counter(stored_labels.values())
    retained_counts = Counter(stored_labels.get(row.doc_id) for row in filtered)
    assert (
        retained_counts[1] >= 0.98 * label_counts[1]
        and retained_counts[0] <= 0.05 * label_counts[0]
    )
    assert set(exact_deduped) == set(
        {
            re.sub(r"[\x20\x09-\x0D]+", " ", row.text): row for row in filtered[::-1]
        }.values()
    )
    assert [row.doc_id for row in near_deduped] == sorted(
        {
            canonical_id
            for *_, canonical_id in brute_force_jaccard_join(
                exact_deduped, JoinSettings()
            )[0]
        }
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    assert [row.doc_id for row in chunks if row.piece == 0] == [
        row.doc_id for row in mixed
    ]


@pytest.mark.parametrize("rows", [0, 100])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, tmp_path, rows
):
    odd_docs.limit(rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": [8, 11, None], "quality": [1, 1, None]}),
        tmp_path / "labels.parquet",
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    packed_ids = {
        doc_id
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
        for doc_id in row.doc_ids
    }
    assert packed_ids == ({None, -5, 4, 5, 7, 8, 9, 10, 11} if rows else set())
