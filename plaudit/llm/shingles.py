"""Build shingle sets and find the shingles that each set shares with other sets.

Shingle frequencies are counted over the distinct sets in the corpus. Most shingles occur in only one set and cannot
contribute to an overlap, so they are dropped during counting. The rest are encoded as tokens: integers that are
consistent across sets and sort from rare to frequent. Shingles are identified by hash, and sets by a 128-bit digest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from plaudit.llm.texts import (
    add_computed_columns,
    run_offsets,
    run_indices,
    run_sums,
    split_words,
    to_binary,
    to_bytes,
)
from plaudit.runtime.batches import from_matrix, slice_batch
from plaudit.runtime.scratch import materialise

# Expected number of occurrences in the sample for a shingle at the hot threshold.
HOT_SAMPLE_OCCURRENCES = 50
# Only the low bytes of a hash are shuffled; the bucket id substitutes for the high bytes.
SHUFFLED_HASH_BYTES = 6
# A token packs a frequency class, an index within its bucket, and the bucket id. Only the first two are shuffled.
NUMBER_BITS, BUCKET_BITS, HOT_CLASS = 25, 32, 63
# Odd multiplier used for Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE_WORDS = 4
MESSAGE_SCHEMA = "bucket int, tags binary, counts binary, items binary"


class ShingleSets(NamedTuple):
    """A batch of shingle sets, stored by concatenating the sorted, distinct hashes of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def keys(self) -> np.ndarray:
        """Return each set's 128-bit digest as a pair of int64 values."""
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                np.split(self.hashes, run_offsets(self.sizes)[1:-1]),
            )
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 2)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles. A shorter text yields one shingle, or none if it has no words."""
    vocabulary, word_ids, counts = split_words(texts)
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    word_hashes = np.insert(word_hashes, run_offsets(counts)[1:].repeat(padding), 0)
    counts = counts + padding

    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for step in range(width):
        hashes ^= word_hashes[step : step + len(hashes)]
        hashes *= GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    text_indices = run_indices(counts)
    hashes = hashes[text_indices[: len(hashes)] == text_indices[width - 1 :]]
    counts = np.maximum(counts - width + 1, 0)

    offsets = run_offsets(counts)
    for set_hashes in np.split(hashes, offsets[1:-1]):
        set_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(hashes[is_first], run_sums(is_first, counts))


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ShingleSets]:
    return (
        build_shingle_sets(texts, width)
        for batch in batches
        for texts in slice_batch(batch["text"])
    )


def find_hot_shingles(docs: DataFrame, width: int, min_docs: int) -> np.ndarray:
    """Return the sorted hashes of shingles that occur in at least `min_docs` documents and would cause bucket skew.

    Hot shingles skip the counting shuffle and get the highest frequency class. Sampling is sufficient to detect them,
    because treating a shingle as hot does not affect the results.
    """
    if docs.count() < min_docs:
        return np.empty(0, np.uint64)

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _iter_shingle_sets(batches, width):
            yield pa.record_batch({"hash": sets.hashes.view(np.int64)})

    fraction = min(1.0, HOT_SAMPLE_OCCURRENCES / min_docs)
    counts = (
        docs.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(emit_hashes, "hash bigint")
        .groupBy("hash")
        .count()
    )
    return np.sort(
        counts.filter(F.col("count") >= min_docs * fraction)
        .toArrow()["hash"]
        .to_numpy()
        .view(np.uint64)
    )


def _lookup_hot_hashes(
    hot_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `hashes` that are hot, and the index of each match in `hot_hashes`."""
    if not len(hot_hashes):
        return np.zeros(len(hashes), bool), np.empty(0, np.int64)
    indices = np.searchsorted(hot_hashes[:-1], hashes)
    return (is_hot := hot_hashes[indices] == hashes), indices[is_hot]


@dataclass(frozen=True)
class ShingledCorpus:
    """A corpus with shingle set metadata for each document.

    `documents` is materialised and holds the `key` and `size` of each row's set and the `tokens` of its hot shingles.
    """

    texts: DataFrame
    documents: DataFrame
    width: int
    hot: np.ndarray
    per_bucket: int

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, shingles_per_bucket: int, hot_threshold: int
    ) -> "ShingledCorpus":
        """Build a shingled corpus from `docs`. Columns other than `text` are passed through to `documents`."""
        hot_hashes = find_hot_shingles(docs, width, hot_threshold)

        def compute_set_metadata(texts: pa.Array) -> list:
            sets = build_shingle_sets(texts, width)
            keys, (is_hot, hot_indices) = sets.keys(), _lookup_hot_hashes(
                hot_hashes, sets.hashes
            )
            tokens = hot_indices | HOT_CLASS << NUMBER_BITS + BUCKET_BITS
            tokens = pa.ListArray.from_arrays(
                run_offsets(run_sums(is_hot, sets.sizes)), tokens
            )
            return [
                to_binary(keys, np.ones(len(keys), int)),
                *keys.T.copy(),
                sets.sizes,
                tokens,
            ]

        schema = "key binary, tag bigint, spare_tag bigint, size bigint, tokens array<bigint>"
        documents = materialise(
            add_computed_columns(docs, "text", compute_set_metadata, schema).drop(
                "text"
            ),
            "sets",
        )
        return cls(
            docs.select("text"), documents, width, hot_hashes, shingles_per_bucket
        )

    def sets_sharing(self, min_shared: Column) -> DataFrame:
        """Return the `key`, `size` and sorted `tokens` of each distinct set with at least `min_shared` shared shingles.

        Each token also flips one bit of the set's `signature`, so the Hamming distance between two signatures is a
        lower bound on the number of tokens in which the sets differ.

        Shingles are labelled with their set's tag and shuffled to buckets by hash; tokens are then shuffled back by
        tag. Both shuffles use batched messages, with one row holding a task's data for a bucket.
        """
        width, hot_hashes = self.width, self.hot
        num_shingles, fallback_tags = self._census()
        num_buckets = max(
            math.ceil(num_shingles / self.per_bucket),
            self.texts.sparkSession.sparkContext.defaultParallelism,
        )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_shingle_messages(sets, hot_hashes, fallback_tags, num_buckets)
                for sets in _iter_shingle_sets(batches, width)
            )

        shingle_messages = group_by_bucket(
            self.texts.mapInArrow(emit_messages, MESSAGE_SCHEMA)
        )
        token_messages = shingle_messages.applyInArrow(
            lambda parcels: _build_token_messages(parcels, num_buckets),
            f"{MESSAGE_SCHEMA}, sender int",
        )
        tag = F.when(
            F.col("spare_tag").isin(fallback_tags), F.col("spare_tag")
        ).otherwise(F.col("tag"))
        sets = (
            self.documents.filter("size > 0")
            .select("key", tag.alias("tag"), "size", "tokens")
            .distinct()
        )
        sets = sets.withColumns(
            {
                "bucket": F.pmod("tag", F.lit(num_buckets)).cast("int"),
                "least": min_shared,
            }
        )
        schema = (
            "key binary, size bigint, tokens array<bigint>, signature array<bigint>"
        )
        return (
            group_by_bucket(sets)
            .cogroup(group_by_bucket(token_messages))
            .applyInArrow(_assemble_token_sets, schema)
        )

    def _census(self) -> tuple[int, list[int]]:
        """Return the total shingle count and the `spare_tag` values needed to resolve tag collisions.

        A tag is half of a 128-bit key, so about one collision is expected among six billion sets.
        """
        fallback_tags = F.slice(
            F.sort_array(F.collect_set("spare_tag")), 2, 2**16
        ).alias("clashing")
        tag_stats = self.documents.groupBy("tag").agg(
            F.sum("size").alias("shingles"), fallback_tags
        )
        return tag_stats.agg(
            F.zeroifnull(F.sum("shingles")), F.flatten(F.collect_set("clashing"))
        ).first()


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[np.unique(values, return_index=True)[1]] = True
    return mask


def _pack_messages(
    items: np.ndarray,
    set_indices: np.ndarray,
    tags: np.ndarray,
    destinations: np.ndarray,
) -> pa.RecordBatch:
    """Pack items into one row per destination bucket, holding the set tags, the item count per set and the items."""
    order = destinations.astype(
        np.min_scalar_type(destinations.max(initial=0))
    ).argsort(kind="stable")
    run_keys = destinations[order].astype(np.int64) << 32 | set_indices[order]
    run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
    run_keys, counts = run_keys[run_starts], np.diff(run_starts, append=len(run_keys))
    buckets, set_counts = np.unique(run_keys >> 32, return_counts=True)
    return pa.record_batch(
        {
            "bucket": buckets.astype(np.int32),
            "tags": to_binary(tags[run_keys & (2**32 - 1)], set_counts),
            "counts": to_binary(counts.astype("<u4"), set_counts),
            "items": to_binary(items.take(order, axis=0), run_sums(counts, set_counts)),
        }
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags, counts, items = (
        to_bytes(parcels[name].combine_chunks())[0]
        for name in ("tags", "counts", "items")
    )
    return tags.view("<i8"), counts.view("<u4"), items


def _build_shingle_messages(
    sets: ShingleSets,
    hot_hashes: np.ndarray,
    fallback_tags: list[int],
    num_buckets: int,
) -> pa.RecordBatch:
    tags, spare_tags = sets.keys().T
    tags = np.where(np.isin(spare_tags, fallback_tags), spare_tags, tags)
    set_indices = run_indices(sets.sizes)
    shuffle_mask = (
        _first_occurrence_mask(tags)[set_indices]
        & ~_lookup_hot_hashes(hot_hashes, sets.hashes)[0]
    )
    hashes = sets.hashes[shuffle_mask].astype("<u8", copy=False)
    low_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, :SHUFFLED_HASH_BYTES]
    return _pack_messages(
        low_bytes,
        set_indices[shuffle_mask],
        tags,
        (hashes >> 32) * np.uint64(num_buckets) >> 32,
    )


def _build_token_messages(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Count a bucket's shingles over distinct sets and emit tokens for those that occur more than once."""
    tags, counts, low_bytes = _unpack_messages(parcels)
    is_first = _first_occurrence_mask(tags)
    hashes = (
        np.pad(
            low_bytes.reshape(-1, SHUFFLED_HASH_BYTES),
            ((0, 0), (0, 8 - SHUFFLED_HASH_BYTES)),
        )
        .view("<i8")
        .ravel()
    )
    tags = tags[is_first]
    hashes = hashes[is_first.repeat(counts)]
    counts = counts[is_first]

    sorted_hashes = np.sort(hashes)
    shared_hashes, repeat_counts = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], return_counts=True
    )
    freq_classes = np.minimum(2 * np.log2(repeat_counts + 1), HOT_CLASS - 1).astype(
        np.int64
    )
    shared_indices = pc.index_in(hashes, pa.array(shared_hashes))
    tokens = (freq_classes << NUMBER_BITS | np.arange(len(shared_hashes))).astype(
        "<u4"
    )[shared_indices.drop_null().to_numpy()]
    set_indices = run_indices(run_sums(np.asarray(shared_indices.is_valid()), counts))
    messages = pa.table(
        _pack_messages(tokens, set_indices, tags, (tags % num_buckets)[set_indices])
    )
    return messages.append_column(
        "sender", pa.repeat(parcels["bucket"][0], len(messages))
    )


def _assemble_token_sets(sets: pa.Table, parcels: pa.Table) -> pa.Table:
    tags, counts, items = _unpack_messages(parcels)
    row_indices = pc.index_in(tags, sets["tag"]).to_numpy()
    hot_counts = pc.list_value_length(sets["tokens"]).to_numpy()
    sizes = np.bincount(row_indices, counts, len(sets)).astype(np.int64) + hot_counts
    meets_minimum = sizes >= sets["least"].to_numpy()

    source_buckets = (
        parcels["sender"]
        .to_numpy()
        .repeat(pc.binary_length(parcels["items"]).to_numpy() // 4)
    )
    tokens = np.append(
        items.view("<u4").astype(np.int64) << BUCKET_BITS | source_buckets,
        pc.list_flatten(sets["tokens"]),
    )
    set_indices = np.append(row_indices.repeat(counts), run_indices(hot_counts))
    tokens = tokens[meets_minimum[set_indices]]
    set_indices = set_indices[meets_minimum[set_indices]]
    token_lists = pa.ListArray.from_arrays(
        run_offsets(sizes[meets_minimum]), tokens[np.lexsort((tokens, set_indices))]
    )
    bit_positions = (tokens.view(np.uint64) * GOLDEN_RATIO >> 48) * (
        64 * SIGNATURE_WORDS
    ) >> 16
    signatures = np.zeros((len(sets), SIGNATURE_WORDS), np.uint64)
    np.bitwise_xor.at(
        signatures, (set_indices, bit_positions // 64), 1 << bit_positions % 64
    )
    sets = (
        sets.select(["key", "size"])
        .filter(meets_minimum)
        .append_column("tokens", token_lists)
    )
    return sets.append_column(
        "signature", from_matrix(signatures[meets_minimum].view(np.int64))
    )
