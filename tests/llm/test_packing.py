"""Tests for token id parity with the tokenizers library, bin packing bounds and sequence round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from plaudit.llm import jobs
from plaudit.llm.byte_pairs import BytePairEncoder
from plaudit.llm.linear_grouping import (
    best_fit,
    pack,
    round_up_sizes,
    assign_to_planned_bins,
)
from plaudit.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, make_dataframe

FRAGMENTS = [
    *" \n\t\x85\xa0\x1c\u3000'aé7!",
    "  ",
    "'s",
    "<|",
    "|>",
    "<| |>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder.from_file()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, encode, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text), 2], "<u4")
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def assert_contiguous_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array([None, *texts]))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [[], *map(ids_of, texts)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_lengths_are_rounded_up_within_groups_of_equal_cardinality():
    sizes, demand = round_up_sizes(np.array([9, 8, 7, 7, 7, 6, 3]), groups=4)
    assert (sizes.tolist(), demand.tolist()) == ([9, 7, 3], [2, 4, 1])


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 64), min_size=1, max_size=40),
    st.integers(1, 20),
    st.integers(1, 12),
)
def test_packs_every_item_within_bin_capacity(lengths, repeats, groups):
    lengths = np.array(lengths * repeats)
    assert np.bincount(pack(lengths, 64, groups), lengths).max() <= 64


def test_configuration_packing_beats_best_fit_on_hard_to_pack_lengths():
    lengths = np.random.default_rng(0).integers(200, 500, 5000)
    num_bins = len(set(pack(lengths, 1024, 64)))
    assert num_bins < 1.02 * lengths.sum() / 1024
    assert num_bins < 0.96 * len(
        set(best_fit(sorted(lengths.tolist(), reverse=True), [], 1024))
    )


def test_last_slot_in_bin_gets_remaining_capacity():
    assert assign_to_planned_bins([6, 5, 4, 4, 4], [[7, 3], [7, 3]], 10) == [
        0,
        1,
        0,
        1,
        -1,
    ]
    assert assign_to_planned_bins([4, 3, 3], [[5, 5], [5, 5]], 10) == [0, 0, 0]


def test_rounding_overhead_is_negligible_with_few_small_items():
    lengths = (
        np.random.default_rng(0).lognormal(5.5, 0.6, 10_000).astype(int) % 1024 + 1
    )
    assert len(set(pack(lengths, 1024, 256))) < 1.002 * lengths.sum() / 1024


def test_edge_case_rows_round_trip_through_sharded_packing(odd_docs, encoder, ids_of):
    packed = pack_chunks(
        chunk_documents(odd_docs, encoder, 500, end_id=2), 500, shard_pieces=6
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == assert_contiguous_sequences(rows, 500)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert_same_rows(unpacked, expected_pieces(EDGE_CASE_ROWS, ids_of, 500))


def test_job_packs_all_tokens_with_high_utilisation(
    spark, data_dir, stored_documents, ids_of
):
    rows = jobs.packed_chunks(spark, data_dir).collect()
    expected_chunks = expected_pieces(
        [(row["doc_id"], row["text"]) for row in stored_documents], ids_of, 1024
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    sequence_lengths = assert_contiguous_sequences(rows, 1024)
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


def test_handles_empty_input(no_docs):
    assert pack_chunks(jobs.tokenise_documents(no_docs), 1024).isEmpty()


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="1 to 8 tokens"):
        pack_chunks(make_dataframe(spark, "length bigint", [(9,)]), 8)
