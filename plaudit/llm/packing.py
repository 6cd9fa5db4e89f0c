"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Token ids are stored as binary, four little-endian bytes per id. Decode them with `numpy.frombuffer(ids, "<u4")`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.byte_pairs import BytePairEncoder
from plaudit.llm.linear_grouping import pack
from plaudit.llm.texts import add_computed_columns, run_offsets, to_binary
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import shuffle_partitions

ID_BYTES = 4


def chunk_documents(
    docs: DataFrame, encoder: BytePairEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents and return one row per chunk: `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Each text is encoded in full and followed by `end_id`, so a null or empty text yields one token. Documents longer
    than `capacity` are split into full-length chunks, except that the first may be shorter. Every row is treated as a
    document, even if its id is duplicated or null. Other columns are ignored.
    """

    def encode_and_chunk(texts: pa.Array) -> list:
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids, run_offsets(counts)[1:], end_id).astype("<u4", copy=False)
        doc_offsets = run_offsets(counts // capacity + 1)
        lengths = np.full(doc_offsets[-1], capacity)
        lengths[doc_offsets[:-1]] = counts % capacity + 1
        return [
            pa.ListArray.from_arrays(doc_offsets, to_binary(ids, lengths)),
            lengths[doc_offsets[:-1]],
        ]

    chunked_docs = add_computed_columns(
        docs.select("doc_id", "text"),
        "text",
        encode_and_chunk,
        "pieces array<binary>, first_length bigint",
    )
    chunks = chunked_docs.select(
        "doc_id", "first_length", F.posexplode("pieces").alias("piece", "ids")
    )
    start = F.greatest(
        F.col("first_length") + (F.col("piece").cast("long") - 1) * capacity, F.lit(0)
    )
    length = (F.octet_length("ids") / ID_BYTES).cast("long")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, groups: int = 256, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length`, which must be between 1 and `capacity`.

    A full chunk forms its own sequence and is not shuffled. The other chunks' lengths are hashed into shards of about
    `shard_pieces` rows, so each shard follows the overall distribution, and packed by linear grouping into `groups`
    sizes. Ties in length are broken by row order. Existing `sequence_id` and `offset` columns are replaced.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length_error = F.raise_error(f"a piece must have 1 to {capacity} tokens")
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    indexed_chunks = chunks.select(
        F.monotonically_increasing_id().alias("row"),
        length.alias("length"),
        F.struct("*").alias("piece"),
    )
    indexed_chunks = materialise(indexed_chunks, "pieces")
    partial_chunks = indexed_chunks.filter(F.col("length") < capacity)
    num_shards = max(1, math.ceil(partial_chunks.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        bin_ids = pack(shard["length"].to_numpy(), capacity, groups)
        order = bin_ids.argsort(kind="stable")
        row_ids = shard["row"].to_numpy()[order]
        offsets = run_offsets(shard["length"].to_numpy()[order])[:-1]
        bin_starts = np.searchsorted(bin_ids[order], bin_ids[order])
        return pa.table(
            {
                "row": row_ids,
                "sequence_id": row_ids[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )

    sharded = partial_chunks.select(
        "row", "length", F.pmod(F.xxhash64("row"), F.lit(num_shards)).alias("shard")
    )
    sharded = sharded.repartition(shuffle_partitions(chunks.sparkSession), "shard")
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "row bigint, sequence_id bigint, offset bigint"
    )
    full_chunks = indexed_chunks.filter(F.col("length") == capacity).select(
        "piece.*", "row", F.lit(0).cast("long")
    )
    return (
        partial_chunks.join(assignments, "row")
        .select("piece.*", "sequence_id", "offset")
        .union(full_chunks)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' `doc_ids` and `offsets` in order."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
