"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, however late its duplicates arrive. Requires the `update` output mode.

    Streaming `dropDuplicates` has no map-side step, so millions of duplicates of a row would all be shuffled to
    one task. Partial aggregation avoids this. The current timestamp is constant within a micro-batch, even on
    replay, so a key is new if and only if its first-seen and last-seen timestamps are equal.
    """
    first_values = [
        F.first(column).alias(column) for column in stream.columns if column != key
    ]
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, (F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .select(stream.columns)
    )


def deduplicate_wide_stream(stream: DataFrame, key: str) -> DataFrame:
    """Variant of `deduplicate_stream` for wide text rows: deduplicates map-side first and keeps only keys in state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
